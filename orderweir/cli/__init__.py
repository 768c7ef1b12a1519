"""The command line. Arguments can be kept in a file, one per line, and passed as `@file`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from orderweir.cli.commands import COMMANDS
from orderweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Exit with a non-zero status on error."""
    parser = ArgumentParser(
        prog="orderweir", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    if "brokers" in args and bool(args.brokers) == bool(args.archive):
        parser.error("give either --brokers or --archive")
    args.run(build_session(), args)

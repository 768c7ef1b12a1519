"""UTF-8 decoding and integer parsing."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    make_valid_utf8,
    raise_error,
    when,
)

NOT_AN_INTEGER = "not a 32-bit integer"


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD instead of raising."""
    return make_valid_utf8(data.cast("string"))


def strict_int(text: Column, on_error: Literal["fail", "null"] = "fail") -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, preserving nulls.

    Unlike a cast, this rejects surrounding whitespace. Depending on `on_error`, invalid input
    either raises an error that includes the value or returns null.
    """
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    value = when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
    if on_error == "null":
        return value
    error_message = format_string(f'{NOT_AN_INTEGER}: "%s"', text)
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))


def plain_int(text: Column) -> Column:
    """Parse a 32-bit integer in canonical decimal form; null otherwise, e.g. for "007" or "+7"."""
    return when(text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("int"))

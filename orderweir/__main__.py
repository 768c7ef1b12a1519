"""Entry point for `python -m orderweir` and for `spark-submit`."""

from orderweir.cli import main

if __name__ == "__main__":
    main()

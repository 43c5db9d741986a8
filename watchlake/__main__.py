"""CLI entry point for `python -m watchlake` and `spark-submit`."""

from watchlake.cli import main

if __name__ == "__main__":
    main()

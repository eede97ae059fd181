"""CLI entry point for `python -m ticketrail` and `spark-submit`."""

from ticketrail.cli import main

if __name__ == "__main__":
    main()

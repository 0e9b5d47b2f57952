"""CLI entry point for `python -m hazecast` and `spark-submit hazecast/__main__.py`."""

from hazecast.cli import main

if __name__ == "__main__":
    main()

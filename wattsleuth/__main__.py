"""CLI entry point for `python -m wattsleuth` and `spark-submit`."""

from wattsleuth.cli import main

if __name__ == "__main__":
    main()

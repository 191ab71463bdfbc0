"""CLI entry point for ``python -m ferrocast`` and ``spark-submit``."""

from ferrocast.cli import main

if __name__ == "__main__":
    main()

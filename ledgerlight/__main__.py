"""CLI entry point for ``python -m ledgerlight`` and ``spark-submit``."""

from ledgerlight.cli import main

if __name__ == "__main__":
    main()

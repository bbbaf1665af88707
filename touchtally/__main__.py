"""CLI entry point for ``python -m touchtally`` and spark-submit."""

from touchtally.cli import main

if __name__ == "__main__":
    main()

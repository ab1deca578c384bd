"""CLI entry point for ``python -m epiloom`` and spark-submit."""

from epiloom.cli import main

if __name__ == "__main__":
    main()

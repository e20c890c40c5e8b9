"""CLI entry point for ``python -m lakeflume`` and ``spark-submit``."""

from lakeflume.cli import main

if __name__ == "__main__":
    main()

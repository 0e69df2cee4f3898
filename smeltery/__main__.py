"""CLI entry point for ``python -m smeltery`` and ``spark-submit``."""

from smeltery.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point for ``python -m titlekit`` and ``spark-submit``."""

from titlekit.cli import main

if __name__ == "__main__":
    main()

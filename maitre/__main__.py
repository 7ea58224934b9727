"""CLI entry point for ``python -m maitre`` and ``spark-submit``."""

from maitre.cli import main

if __name__ == "__main__":
    main()

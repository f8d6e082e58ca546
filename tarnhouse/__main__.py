"""CLI entry point for ``python -m tarnhouse`` and ``spark-submit``."""

from tarnhouse.cli import main

if __name__ == "__main__":
    main()

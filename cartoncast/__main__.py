"""CLI entry point for ``python -m cartoncast`` and ``spark-submit``."""

from cartoncast.cli import main

if __name__ == "__main__":
    main()

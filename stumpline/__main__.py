"""CLI entry point for ``python -m stumpline`` and ``spark-submit``."""

from stumpline.cli import main

if __name__ == "__main__":
    main()

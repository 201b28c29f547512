"""Entry point for ``python -m sigwatch`` and ``spark-submit``."""

from sigwatch.cli import main

if __name__ == "__main__":
    main()

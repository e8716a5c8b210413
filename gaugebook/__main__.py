"""Entry point for ``python -m gaugebook`` and ``spark-submit``."""

from gaugebook.cli import main

if __name__ == "__main__":
    main()

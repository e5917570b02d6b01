"""Entry point for ``python -m gaugeway`` and for ``spark-submit``."""

from gaugeway.cli import main

if __name__ == "__main__":
    main()

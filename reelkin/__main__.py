"""Entry point for ``python -m reelkin`` and for ``spark-submit``."""

from reelkin.cli import main

if __name__ == "__main__":
    main()

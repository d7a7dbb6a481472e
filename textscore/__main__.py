"""Entry point for ``python -m textscore`` and ``spark-submit``."""

from textscore.cli import main

if __name__ == "__main__":
    main()

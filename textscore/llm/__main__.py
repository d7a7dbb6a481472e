"""Entry point of ``python -m textscore.llm``."""

from textscore.llm.cli import main
from textscore.llm.queries import QUERIES

if __name__ == "__main__":
    main(QUERIES)

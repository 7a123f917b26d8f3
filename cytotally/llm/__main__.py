"""CLI entry point for the corpus jobs: ``python -m cytotally.llm --help``."""

import sys

from cytotally.cli import Program, main
from cytotally.llm import jobs

if __name__ == "__main__":
    sys.exit(
        main(
            program=Program(
                "cytotally.llm",
                "Prepare a text corpus for language-model training.",
                [jobs],
            )
        )
    )

"""CLI entry point for the corpus jobs: ``python -m maitre.llm <job> <source_dir>``."""

from maitre.cli import main
from maitre.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs)

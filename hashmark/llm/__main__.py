"""Command-line entry point for the corpus jobs."""

from hashmark.cli import main
from hashmark.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="hashmark.llm")

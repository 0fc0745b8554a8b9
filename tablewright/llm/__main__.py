"""Command-line entry point for corpus jobs."""

from tablewright.cli import main
from tablewright.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="tablewright.llm")

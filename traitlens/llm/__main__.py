"""Command-line entry point for the corpus jobs: ``python -m traitlens.llm JOB DATA``."""

from traitlens.cli import main
from traitlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Run a job with ``python -m traitlens``, or by passing this file to ``spark-submit``."""

from traitlens.cli import main

if __name__ == "__main__":
    main()

"""Entry point for running jobs with `python -m moodmill` or by passing this file to `spark-submit`."""

from moodmill.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point for corpus jobs. See `python -m moodmill.llm --help`."""

from moodmill.llm.cli import main

if __name__ == "__main__":
    main()

"""Run ``python -m forecourt --help`` for the list of jobs."""

from forecourt.cli import main

if __name__ == "__main__":
    main()

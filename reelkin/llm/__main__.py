"""Command-line entry point for the corpus reports."""

from reelkin.cli import main

if __name__ == "__main__":
    main(modules=["llm.jobs"])

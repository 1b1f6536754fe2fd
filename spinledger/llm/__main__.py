"""CLI entry point for `python -m spinledger.llm`."""

from spinledger.llm.cli import main

if __name__ == "__main__":
    main()

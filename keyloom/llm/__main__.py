"""Entry point for ``python -m keyloom.llm``, the text corpus CLI."""

from keyloom.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m keyloom``."""

from keyloom.cli import main

if __name__ == "__main__":
    main()

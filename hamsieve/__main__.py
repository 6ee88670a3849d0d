"""Entry point for `python -m hamsieve`."""

import sys

from hamsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())

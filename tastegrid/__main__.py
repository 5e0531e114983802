"""Entry point for `python -m tastegrid`."""

from tastegrid.cli import main

if __name__ == "__main__":
    main()

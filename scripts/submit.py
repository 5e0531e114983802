"""Entry point for `spark-submit`. Accepts the same arguments as `python -m tastegrid`."""

from tastegrid.cli import main

if __name__ == "__main__":
    main()

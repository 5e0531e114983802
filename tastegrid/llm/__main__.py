"""CLI entry point for the corpus queries. See `python -m tastegrid.llm --help`."""

from tastegrid.cli import discover_commands, main
from tastegrid.llm import queries

if __name__ == "__main__":
    main(offered=discover_commands(queries))

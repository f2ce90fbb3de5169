"""Command-line interface for the corpus queries: ``python -m wakeline.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wakeline.cli import run_command
from wakeline.llm import queries
from wakeline.queries.catalog import build_catalog


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command on a corpus."""
    parser = argparse.ArgumentParser(
        prog="wakeline.llm", description="Prepare a corpus for model training."
    )
    run_command(parser, build_catalog([queries]).values(), argv)


if __name__ == "__main__":
    main()

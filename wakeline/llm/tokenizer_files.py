"""Locate a tokenizer's vocabulary file. It is read once and shipped to the executors with the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)

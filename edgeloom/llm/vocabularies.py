"""Resolve paths to tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(path: str | os.PathLike | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the path to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is not None:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)

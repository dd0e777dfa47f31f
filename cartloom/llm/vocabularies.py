"""Locate and load tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``. Only the driver opens the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a vocabulary file, or set TOKENIZER_DIR to the folder that holds {default_name}."
        )
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()

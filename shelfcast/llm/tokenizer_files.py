"""Locate the vocabulary files of public tokenizers, which are not bundled with the library."""

import os
from pathlib import Path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory or not (Path(directory) / name).is_file():
        raise FileNotFoundError(
            f"Pass the folder that holds {name}, or set the environment variable TOKENIZER_DIR"
        )
    return Path(directory) / name

"""Vocabulary file locations for the built-in jobs."""

import os

from kilowatch.errors import SettingsError

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def vocabulary_file(filename: str) -> str:
    """Return the path of a file in `TOKENIZER_DIR`. Executors do not need access to it."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)

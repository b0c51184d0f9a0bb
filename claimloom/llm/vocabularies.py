"""Path resolution for public tokenizer files."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str | Path) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``, and return any other path unchanged.

    Only the driver reads the file. Executors receive its contents with their tasks.
    """
    if os.path.dirname(name):
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the full path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)

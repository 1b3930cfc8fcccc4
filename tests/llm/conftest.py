import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from flawdex.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a whole text's token IDs from the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )

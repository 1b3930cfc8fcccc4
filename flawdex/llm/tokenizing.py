"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from flawdex.llm.tasks import iter_sections
from flawdex.llm.word_cache import WordCache

# Detects whether a tokenizer lowercases, drops whitespace and splits punctuation from letters.
_PROBE = (
    f" It's  a\ttest,\nof 12\r\nWords\x0b.\x0c! café. {'a'.join(string.printable)} end "
)
# UTF-8 lead bytes of combining accents, whose composition with a letter can depend on its case.
_ACCENTS = (b"\xcc", b"\xcd")
_WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes full texts and appends ``end_id`` to each. Created on the driver, then broadcast.

    If the tokenizer uses an end-of-word suffix and ignores case and whitespace, a text can be
    encoded word by word. Words are then encoded once and cached, which is many times faster. Texts
    with special tokens or combining accents bypass the cache and are tokenized in sections to bound
    memory use. Any other tokenizer receives each text in a single call.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        vocab_ids = Tokenizer.from_str(self._definition).get_vocab().values()
        self.id_count = max(end_id, *vocab_ids) + 1
        self.typecode = "H" if self.id_count <= 1 << 16 else "I"

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each UTF-8 text's token ids, packed as unsigned integers of array type `typecode`."""
        cacheable = [
            self._library.lowered(text) if self._cache else None for text in texts
        ]
        cached_ids = iter(
            self._cache.encode(list(filter(None, cacheable))) if any(cacheable) else ()
        )
        encoded = (
            next(cached_ids) if lowercased else self._without_cache(text)
            for text, lowercased in zip(texts, cacheable)
        )
        return [b"".join([ids, array(self.typecode, [self.end_id])]) for ids in encoded]

    def _without_cache(self, text: bytes) -> array:
        ids = array(self.typecode)
        for section in (
            iter_sections(text)
            if self._cache and not self._library.has_phrases
            else [text]
        ):
            ids.fromlist(self._library.ids(section))
        return ids

    @cached_property
    def _library(self) -> "_Library":
        return _Library(self._definition)

    @cached_property
    def _cache(self) -> WordCache | None:
        if not self._library.ends_word.any():
            return None
        cache = WordCache(self._library.words, self.typecode)
        probe = _PROBE.encode()
        [cached_ids] = cache.encode([probe.lower()])
        return cache if cached_ids.tolist() == self._library.ids(probe) else None


class _Library:
    """Wrapper around the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model_only = Tokenizer(self._whole.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        added_tokens = self._whole.get_added_tokens_decoder().values()
        self._delicate = [
            *_ACCENTS,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self.has_phrases = any(
            token.content.split() != [token.content] for token in added_tokens
        )

        vocabulary = self._whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._whole.model, "end_of_word_suffix", None):
            for token, token_id in vocabulary.items():
                self.ends_word[token_id] = token.endswith(suffix)

    def ids(self, text: bytes) -> list[int]:
        """Encode a text with the full tokenizer pipeline."""
        return _ids(self._whole, text)

    def lowered(self, text: bytes) -> bytes | None:
        """Lowercase ASCII letters, or return None if lowercasing or splitting could change the ids."""
        lowercased = text.lower()
        return (
            None
            if any(marker in lowercased for marker in self._delicate)
            else lowercased
        )

    def words(self, words: set[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each lowercased word with its token ids. Words of only a-z skip normalization."""
        ascii_words = set(filter(bytes.isalpha, words))
        other_words = words - ascii_words
        unicode_words = {
            word for word in other_words if word.decode(errors="replace").isalpha()
        }
        for tokenizer, subset in (
            (self._model_only, ascii_words),
            (self._whole, unicode_words),
        ):
            for batch in batched(subset, _WORDS_PER_CALL):
                yield from zip(batch, self._together(tokenizer, batch))
        yield from ((word, self.ids(word)) for word in other_words - unicode_words)

    def _together(
        self, tokenizer: Tokenizer, words: Sequence[bytes]
    ) -> list[list[int]]:
        """Encode alphabetic words in one call, then split the ids after each end-of-word token."""
        ids = _ids(tokenizer, b" ".join(words))
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) != len(words):
            return list(map(self.ids, words))
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    decoded = text.decode(errors="replace")
    return tokenizer.encode_batch_fast([decoded], add_special_tokens=False)[0].ids

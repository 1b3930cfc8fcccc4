"""A bounded, array-backed cache of token ids per word."""

import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np

from flawdex.llm.tasks import iter_sections

SLOT_BITS = 21
MAX_IDS = 1 << 24

# A cache key is a word's bytes, padded with spaces to three 64-bit lanes.
_LANES = 3
_SPACES = np.frombuffer(b" " * 8, "<u8")[0]
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_mask(characters: str) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


_CLASSES = [
    _build_byte_mask(chars)
    for chars in (string.whitespace, string.ascii_letters, string.punctuation)
]


class WordCache:
    """A direct-mapped cache. Each slot holds a word's key and the location of its token ids.

    A collision evicts the existing entry. Words are split at whitespace and where punctuation
    follows a letter. ``encode_words`` encodes cache misses and may return them in any order.
    """

    def __init__(
        self,
        encode_words: Callable[[set[bytes]], Iterable[tuple[bytes, list[int]]]],
        typecode: str,
    ):
        self._encode_words = encode_words
        self._slots = np.zeros((1 << SLOT_BITS, _LANES + 1), np.uint64)
        self._ids = array(typecode)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the concatenated token ids of each text's words."""
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        split_indices = np.zeros(len(texts), np.int64)
        id_chunks = []
        for section in iter_sections(b" ".join(texts)):
            starts, ends = _word_bounds(section)
            spans = self._places(section, starts, ends).view(np.int64)
            cache_offsets = spans >> 32
            counts = spans & 0xFFFFFFFF
            out_offsets = np.concatenate([[0], counts.cumsum()])
            indices = (cache_offsets - out_offsets[:-1]).repeat(counts) + np.arange(
                out_offsets[-1]
            )
            id_chunks.append(np.asarray(self._ids).take(indices))
            split_indices += out_offsets[starts.searchsorted(text_ends)]
            text_ends -= len(section)
        return np.split(np.concatenate(id_chunks), split_indices)[:-1]

    def _places(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each word's packed span: cache offset in the upper 32 bits, id count in the lower."""
        if len(self._ids) > MAX_IDS:
            self._slots[:], self._ids = 0, self._ids[:0]
        keys = _keys(text, starts, ends)
        hashes = np.uint64(0)
        for lane in keys:
            hashes = (hashes ^ hashes >> 32 ^ lane) * _MIXER
        slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)
        *cached_keys, spans = self._slots.take(slots, axis=0).T
        is_miss = ends - starts >= 8 * _LANES
        for lane, cached_lane in zip(keys, cached_keys):
            is_miss |= lane != cached_lane

        misses, new_spans = np.flatnonzero(is_miss), {}
        words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        for word, ids in self._encode_words(set(words)):
            new_spans[word] = len(self._ids) << 32 | len(ids)
            self._ids.fromlist(ids)
        spans[misses] = [new_spans[word] for word in words]
        self._slots[slots[misses]] = np.stack(
            [column[misses] for column in (*keys, spans)], axis=1
        )
        return spans.copy()


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = b" " + text + b" "
    is_space, is_letter, is_punct = (
        np.frombuffer(padded.translate(mask), bool) for mask in _CLASSES
    )
    is_split = is_letter[:-1] & is_punct[1:]
    starts = (is_space[:-1] > is_space[1:]) | is_split
    ends = (is_space[:-1] < is_space[1:]) | is_split
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _keys(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return the lanes of each word's key, XORed with spaces so that a key is never all zeros."""
    padded = text + b" " * 8 * (_LANES + 1)
    sliding_windows = np.ndarray(len(text) + 8 * _LANES, "<u8", padded, strides=1)
    lanes = [np.zeros(len(starts), np.uint64) for _ in range(_LANES)]
    lengths = ends - starts
    for offset, lane in zip(range(0, 8 * _LANES, 8), lanes):
        word_indices = np.flatnonzero(lengths > offset)
        masks = _FIRST_BYTES.take(lengths[word_indices] - offset, mode="clip")
        lane[word_indices] = (
            sliding_windows[starts[word_indices] + offset] ^ _SPACES
        ) & masks
    return lanes

"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with a limit of {max_bits} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        order = np.argsort(weights := np.concatenate([leaves, packages]), kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(levels):
        num_selected_leaves = is_leaf[:num_selected].sum()
        lengths[ids_by_frequency[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, fully determined by its code lengths.

    Codewords are assigned in order of length, then id. Output is written most significant bit
    first and zero-padded to a multiple of 32 bits.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_ids = block_ids
        self._longest = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._widths = 1 << (self._longest - lengths[self._ids])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids, returning the bitstream and each block's bit offset."""
        ids = ids.astype(np.intp)
        lengths = self.lengths.take(ids)
        offsets = lengths.cumsum(dtype=np.int64)
        offsets -= lengths
        # A codeword spans at most two consecutive 32-bit words.
        offsets_in_word = offsets.astype(np.uint8) & 31
        aligned_codes = self._top_aligned.take(ids)
        aligned_codes >>= offsets_in_word
        is_first_in_word = np.concatenate(
            [[True], offsets_in_word[1:] < offsets_in_word[:-1]]
        )
        word_pairs = np.add.reduceat(aligned_codes, np.flatnonzero(is_first_in_word))
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), offsets[:: self.block_ids]

    def decode(self, bitstream: bytes, block_offsets: np.ndarray) -> np.ndarray:
        """Decode the blocks starting at the given bit offsets. A partial last block is padded.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        words = np.frombuffer(bitstream + bytes(4 * self.block_ids + 4), ">u4").astype(
            np.int64
        )
        word_pairs = words[:-1] << 32 | words[1:]
        offsets = block_offsets.astype(np.int64)
        mask = (1 << self._longest) - 1
        ids = np.empty((self.block_ids, len(offsets)), "<u4")
        for row in ids:
            lookahead = (
                word_pairs.take(offsets >> 5) >> (64 - self._longest - (offsets & 31))
                & mask
            )
            entries = self._table.take(lookahead)
            row[:] = entries >> 5
            offsets += entries & 31
        return ids.T.ravel()

    @cached_property
    def _top_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = self._widths.cumsum() - self._widths
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from lookahead bits to the next id, with its code length in the low 5 bits."""
        return (
            (self._ids << 5 | self.lengths[self._ids])
            .astype(np.uint32)
            .repeat(self._widths)
        )

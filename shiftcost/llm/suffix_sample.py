"""Content-defined suffix sampling for a sparse suffix array.

Each substring of ``length`` bytes is represented by the suffix that starts at the minimizer of its
first ``window`` positions (Schleimer et al., "Winnowing", 2003). The selection depends only on the
substring's bytes, so the suffixes of equal substrings share their first ``depth`` bytes.

A suffix is treated as a chain of blocks, each ending where another sampled suffix starts. Prefix
doubling operates on these blocks as it would on single characters in a full suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shiftcost.llm import arrays

_GRAM_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

MIN_LENGTH = 2 * _GRAM_BYTES


@dataclass(frozen=True)
class SamplingParams:
    """Sampling distances, in bytes, derived from the length of the substrings to compare."""

    length: int

    @property
    def window(self) -> int:
        """Minimizer window size. About two positions are sampled per window."""
        return self.length // 6

    @property
    def min_block(self) -> int:
        return self.window // 2

    @property
    def depth(self) -> int:
        """Minimum number of bytes a suffix shares with each substring it represents."""
        return self.length - self.window + 1

    @property
    def look_ahead(self) -> int:
        """Number of bytes needed to determine one minimizer."""
        return self.window + _GRAM_BYTES - 1

    @property
    def reach(self) -> int:
        """Offset up to which a suffix's block boundaries depend only on its first ``depth`` bytes."""
        return self.depth - self.look_ahead

    @property
    def rounds(self) -> int:
        """Number of doubling rounds needed for a rank to cover all blocks within ``reach``."""
        return (self.reach // self.min_block - 1).bit_length()


class SuffixSample:
    """Sampled suffixes of a batch of texts, with positions as byte offsets into the whole batch.

    Suffix ``i`` starts at ``position[i]`` in text ``text[i]``, which begins at ``origin[i]``. It
    represents the substrings starting at ``first[i]`` through ``last[i]``; this range may be empty
    near the end of a text. Its first block ends at ``block_end[i]``, and the ``n_blocks[i]`` blocks
    determined by its first ``depth`` bytes end at ``chain_end[i]``. ``twin[i]`` is the first suffix
    in the same text with the same ``depth``-byte prefix, so periodic texts have few suffixes to sort.
    """

    def __init__(self, texts: pa.Array, sampling: SamplingParams):
        data, text_offsets = arrays.text_bytes(texts)
        self._bytes = data.tobytes()
        minimizers = _minimizers(data, sampling.window)
        first = np.flatnonzero(arrays.run_starts(minimizers))
        last = np.append(first, len(data))[1:] - 1
        position = minimizers[first]
        text_idx = np.searchsorted(text_offsets, position, "right") - 1
        text_start = text_offsets[text_idx]
        text_end = text_offsets[text_idx + 1]
        is_valid = (last >= text_start) & (
            position + sampling.min_block + sampling.look_ahead <= text_end
        )

        self.text = text_idx[is_valid]
        self.origin = text_start[is_valid]
        self.position = position[is_valid]
        self.first = np.maximum(first, text_start)[is_valid]
        self.last = np.minimum(last, text_end - sampling.length)[is_valid]
        self.block_end = minimizers[self.position + sampling.min_block]
        self._follow_blocks(sampling.reach)

        prefix_hash = self.hash(
            self.position,
            np.minimum(self.position + sampling.depth, text_end[is_valid]),
        )
        _, first_idx, inverse = np.unique(
            prefix_hash + self.text, return_index=True, return_inverse=True
        )
        self.twin = first_idx[inverse]

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash of each given byte range in the batch."""
        slices = map(
            self._bytes.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts)).view(
            np.int64
        )

    def partners(self, suffixes: np.ndarray) -> pa.ListArray:
        """Return the text position whose rank each suffix is paired with in each doubling round.

        The partner is 1, 2, 4 ... blocks ahead. In the last round the distance is capped so that
        the pair ends at the end of the block chain.
        """
        n_rounds = np.ceil(np.log2(self.n_blocks[suffixes])).astype(np.int64)
        row_idx, round_idx = arrays.expand_counts(n_rounds)
        suffix_idx = suffixes[row_idx]
        block_offset = np.minimum(
            2**round_idx, self.n_blocks[suffix_idx] - 2**round_idx
        )
        partner_pos = (
            self.position[self.twin[self._chains[block_offset, suffix_idx]]]
            - self.origin[suffix_idx]
        )
        return arrays.to_list_array(n_rounds, partner_pos.astype(np.int32))

    def _follow_blocks(self, reach: int) -> None:
        """Build each suffix's chain of blocks that end within ``reach`` bytes of its start."""
        n_suffixes = len(self.position)
        next_idx = np.append(np.searchsorted(self.position, self.block_end), n_suffixes)
        block_ends = np.append(self.block_end, np.iinfo(np.int64).max)
        chains = [np.arange(n_suffixes)]
        self.n_blocks = np.zeros(n_suffixes, np.int64)
        while (in_range := block_ends[chains[-1]] - self.position <= reach).any():
            self.n_blocks += in_range
            chains.append(next_idx[chains[-1]])
        self._chains = np.stack(chains)
        self.chain_end = block_ends[self._chains[self.n_blocks - 1, chains[0]]]


def _minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the lowest 8-byte hash in each sliding window, leftmost on ties."""
    keys = arrays.eight_byte_grams(data) * arrays.HASH_MULTIPLIERS[0]
    keys &= ~_LOW_32_BITS_MASK
    keys |= np.arange(len(data), dtype=np.uint64)
    covered_width = 1
    while covered_width < window:
        shift = min(covered_width, window - covered_width)
        np.minimum(keys[:-shift], keys[shift:], out=keys[:-shift])
        covered_width += shift
    keys &= _LOW_32_BITS_MASK
    return keys.view(np.int64)

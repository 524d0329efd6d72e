"""NumPy helpers for the texts of one Arrow batch: word boundaries, hashes and partial sums."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)

# Texts are processed in slices whose arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Number of output rows that a task combines before the shuffle.
CHUNK_ROWS = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        byte_starts = text_bytes(batch["text"])[1][:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_starts // target_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch[start:end]


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into non-empty chunks of about :data:`CHUNK_ROWS` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= CHUNK_ROWS:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffered)


def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each chunk by its first column and sum the others, to reduce shuffle volume."""
    for chunk in rechunk_batches(batches):
        keys, *value_columns = (column.to_numpy() for column in chunk.columns)
        order = np.argsort(keys)
        group_starts = np.flatnonzero(run_starts(keys[order]))
        sums = (
            np.add.reduceat(values[order], group_starts) for values in value_columns
        )
        yield pa.record_batch([keys[order[group_starts]], *sums], chunk.schema.names)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the positions within each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - counts_to_offsets(counts)[indices]


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of ``data`` into binary values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_list_entries(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list column into parent row indices and values (one array per struct field)."""
    row_indices = np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
    )
    values = column.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return row_indices, *(field.to_numpy() for field in fields)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> np.uint64(27))) * HASH_MULTIPLIERS[2]
    return values ^ (values >> np.uint64(31))


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash over all the bytes of each span."""
    grams = eight_byte_grams(data)
    lengths = ends - starts
    hashes = mix64(
        grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    long_span_idx, block_idx = expand_counts((lengths[long_spans] - 1) >> 3)
    span_idx = long_spans[long_span_idx]
    offset = 8 * block_idx + 8
    blocks = (
        grams[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    np.add.at(hashes, span_idx, mix64(mix64(blocks) + offset.astype(np.uint64)))
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, family: int = 0
) -> np.ndarray:
    """Combine each window of ``width`` hashes into an int64 hash; families are independent."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= HASH_MULTIPLIERS[family]
        combined += hashes[offset:][starts]
    return mix64(combined).view(np.int64)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordBatch:
    """A batch of texts tokenized into words, which are indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, the first of
    which is word ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, *, lower: bool = False, is_part=is_not_space):
        data, byte_offsets = text_bytes(texts)
        if lower:
            data = data | ((data >= 0x41) & (data <= 0x5A)) * np.uint8(0x20)
        in_word = is_part(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        self.data, self.inside = data, in_word
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

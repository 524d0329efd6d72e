"""Document tokenization into pieces of token ids, using a ``tokenizers`` vocabulary file."""

import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shiftcost.llm import arrays
from shiftcost.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")

# Each distinct word is encoded once per this many bytes of text.
_DICTIONARY_BYTES = 40 << 20

_WORDS_PER_CALL = 256

# Punctuation that never shares a token with the letters before it.
_PUNCTUATION = string.punctuation.replace("'", "")

# Probe text that detects whether whitespace or neighbouring words affect token ids.
_PROBE_TEXT = " It's a  tokenizer\ttest:\n\n1 23, e ́ a\r\nof the end . "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Only a document's last piece may be shorter than
    ``max_length``. The tokenizer file is read on the driver and broadcast to the executors.

    A null or empty text yields one piece containing only ``end_id``, and texts are never truncated.
    Each row is encoded independently, even if its id is null or duplicated. Other columns are
    ignored. Empty input gives an empty result.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for one token at least")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts, ids in BatchEncoder(tokenizer_json.value).encode(batches):
            ids = np.insert(ids, np.cumsum(counts), end_id)
            text_idx, piece_idx = arrays.expand_counts(counts // max_length + 1)
            length = np.minimum(
                counts[text_idx] + 1 - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": length,
                    "token_ids": arrays.to_binary_array(length * ID_TYPE.itemsize, ids),
                }
            )

    return docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


class BatchEncoder:
    """Encodes batches of texts, word by word if the tokenizer discards whitespace between words.

    A corpus has about one distinct word per ten words, so encoding each only once is much faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._letter_spellings()
        self._letters = "".join(map(chr, self._spellings))
        self._spaced = Tokenizer.from_str(self._tokenizer.to_str())
        self._spaced.add_special_tokens([" "])
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, self._letters + _PUNCTUATION, *added_tokens])
        ((_, _, ids),) = self._by_word([pa.record_batch({"text": [probe]})])
        self.by_word = ids.tolist() == _encode_text(self._tokenizer, probe)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its token count per ``text`` and its flattened token ids."""
        for batch in arrays.sliced(batches, _DICTIONARY_BYTES):
            slices = list(arrays.sliced([batch]))
            yield from self._by_word(slices) if self.by_word else self._by_text(slices)

    def _by_text(self, slices: list[pa.RecordBatch]):
        for batch in slices:
            ids = [
                np.array(_encode_text(self._tokenizer, text), ID_TYPE)
                for text in batch["text"].to_pylist()
            ]
            yield batch, np.fromiter(map(len, ids), np.int64), np.concatenate(ids)

    def _by_word(self, slices: list[pa.RecordBatch]):
        word_lists = [pc.ascii_split_whitespace(batch["text"]) for batch in slices]
        word_offsets = [texts.offsets.to_numpy().copy() for texts in word_lists]
        dict_encoded = pa.chunked_array(
            [texts.flatten() for texts in word_lists]
        ).dictionary_encode()
        del word_lists
        ids_by_word = self._ids_by_word(dict_encoded.chunk(0).dictionary)
        for batch, offsets, words in zip(
            slices, word_offsets, dict_encoded.chunks, strict=True
        ):
            ids = ids_by_word.take(words.indices)
            counts = np.diff(ids.offsets.to_numpy()[offsets]).astype(np.int64)
            yield batch, counts, ids.flatten().to_numpy()

    def _ids_by_word(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, using a fast path for alphabetic stems.

        Most words are a stem of letters with optional trailing punctuation. Normalization and
        pre-tokenization dominate the tokenizer's runtime, and a stem can skip both: it is mapped
        through a per-letter translation table and passed directly to the model.
        """
        suffixes = pc.utf8_ltrim(words, self._letters)
        is_simple = pc.equal(pc.utf8_ltrim(suffixes, _PUNCTUATION), "")
        encoded_parts = (
            _encode_distinct(
                pc.if_else(is_simple, pc.utf8_rtrim(words, _PUNCTUATION), ""),
                self._of_stems,
            ),
            _encode_distinct(
                pc.if_else(is_simple, suffixes, words), self._of_any_words
            ),
        )
        interleaved = pa.concat_arrays(encoded_parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return arrays.to_list_array(
            np.diff(interleaved.offsets.to_numpy()[::2]), interleaved.flatten()
        )

    def _of_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        normalized = " ".join(stems).translate(self._spellings).split(" ")
        tokenized = list(map(self._tokenizer.model.tokenize, normalized))
        ids = [token.id for tokens in tokenized for token in tokens]
        return np.fromiter(map(len, tokenized), np.int64), np.array(ids, ID_TYPE)

    def _of_any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in a single call, using the special space token as a delimiter."""
        ids = np.array(_encode_text(self._spaced, " ".join(words) + " "), ID_TYPE)
        is_space = ids == ids[-1]
        return np.diff(np.flatnonzero(is_space), prepend=-1) - 1, ids[~is_space]

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin, Greek or Cyrillic letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in (
            filter(str.isalpha, map(chr, range(0x500))) if pre_tokenizer else ()
        ):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            pre_tokens = pre_tokenizer.pre_tokenize_str(normalized)
            if normalized.isalpha() and len(pre_tokens) == 1:
                translation_table[ord(letter)] = pre_tokens[0][0]
        return translation_table


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_distinct(strings: pa.Array, encode_fn) -> pa.ListArray:
    """Return the token ids of each string, passing each distinct value to ``encode_fn`` once."""
    dict_encoded = strings.dictionary_encode()
    starts = range(0, len(dict_encoded.dictionary), _WORDS_PER_CALL)
    chunks = (dict_encoded.dictionary.slice(start, _WORDS_PER_CALL) for start in starts)
    encoded_chunks = (
        encode_fn(chunk.to_numpy(zero_copy_only=False).tolist()) for chunk in chunks
    )
    return arrays.to_list_array(*map(np.concatenate, zip(*encoded_chunks))).take(
        dict_encoded.indices
    )

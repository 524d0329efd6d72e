import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcost.errors import InputError
from shiftcost.llm.packing import assemble_sequences, pack_pieces, plan_slots
from shiftcost.llm.tokenizing import ID_TYPE, BatchEncoder, tokenize_into_pieces
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents
from tests.support import row_multiset

_FRAGMENTS = [*" \t\n\x0b\x1c\x85 ́aZΣİ'1.😀", "the", "'s", "<|endoftext|>"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=20).map("".join) | st.text(
    max_size=20
)


def vocabulary_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text("utf-8")
    encoder = BatchEncoder(tokenizer_json)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(st.lists(_TEXTS, min_size=1, max_size=5))
@example([""])
@example(["x " * 300_000, ""])
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids.tolist()
        for _, counts, flat_ids in encoder.encode([pa.record_batch({"text": texts})])
        for ids in np.split(flat_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 24) | st.integers(1, 6), max_size=80))
def test_histogram_plan_matches_brute_force_best_fit(lengths):
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for rank in range(slots.n_pieces):
            sequence_index, slot_index = divmod(rank, slots.per_sequence)
            assert (
                loads[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            loads[slots.first_sequence + sequence_index] += slots.length
    assert sorted(loads.values()) == brute_force.best_fit_loads(lengths, 24)
    assert sorted(loads) == list(range(len(loads)))


def test_plan_size_is_bounded_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 5 * 4096


def test_edge_case_rows_round_trip_through_packing(large_scale):
    rows = [*corpora.make_rows_with_invalid_ids(), (30, "a " * 63), (31, "a " * 64)]
    docs = corpora.with_colliding_columns(documents(large_scale, rows))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, vocabulary_path(), 64, end_id=1), 64
    )

    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, ID_TYPE)
        assert len(ids) == sequence.length <= 64
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, tuple(ids[start : start + 64])) for start in range(0, len(ids), 64)
        )
    assert actual == expected


def test_handles_skewed_and_invalid_lengths_and_column_collisions(spark):
    length = F.expr(
        "CASE WHEN id = 0 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE id % 20 END"
    )
    pieces_df = corpora.with_colliding_columns(
        spark.range(3000).select(length.alias("own"))
    )
    packed_df = pack_pieces(pieces_df.withColumn("length", F.col("own")), 20)
    corpora.assert_extra_columns_preserved(packed_df, "length", "sequence_id")
    assert set(row_multiset(packed_df.where("sequence_id IS NULL"), "length")) == {
        (None,),
        (0,),
    }
    assigned_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .dropna()
        .toPandas()
        .sort_values("offset")
    )
    for _, sequence_pdf in assigned_pdf.groupby("sequence_id"):
        *offsets, total = accumulate(sequence_pdf["length"], initial=0)
        assert offsets == sequence_pdf["offset"].tolist() and total <= 20
    with pytest.raises(InputError):
        pack_pieces(packed_df, 18)

"""Tests that token ids round-trip through token files and match the tokenizer's output."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from indexpanel.llm import pfor, queries
from indexpanel.llm.token_files import read_documents, read_range, write_token_files
from indexpanel.llm.tokenising import Encoder, load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
)
from tests.support.brute_force import read
from tests.support.running import configured

TEXT_FRAGMENTS = [
    *"aZJ.,' \n\x1c\x85\xa01éΣİ州😀̌́",
    "It's",
    "'ll",
    "Word.",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def _tokenizer_path(name: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(load_vocabulary(_tokenizer_path(), 1, by_word=True))


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 700),
    st.integers(0),
)
def test_pfor_round_trips_any_range(count, bits, percentile, start, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(1 << 32, size=count) >> rng.integers(32 - bits, 33, count)
    packed = pfor.encode(values, percentile)
    assert pfor.decode(packed).tolist() == values.tolist()
    assert (
        pfor.decode(packed, start, start + 130).tolist()
        == values[start : start + 130].tolist()
    )


def test_pfor_byte_layout_of_block_with_one_outlier():
    values = np.array([1000, 1001] * 64 + [7] * 5)
    values[2] = 1000 + 2 * 300
    packed = pfor.encode(values)
    first_block = (
        (1000).to_bytes(4, "little")
        + bytes([1, 1, 2])
        + b"\xaa" * 16
        + bytes([2])
        + (300).to_bytes(2, "little")
    )
    assert packed.data == first_block + bytes(
        [7, 0, 0, 0, 0, 0, 0]
    ) and packed.block_starts.tolist() == [0, 26, 33]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_encoding_by_word_matches_encoding_whole_texts(encoder, texts):
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )


def test_word_cache_is_cleared_when_full(encoder, monkeypatch):
    texts = pa.array([TextGenerator(0).text(50)])
    expected = encoder.encode(texts)[0].tolist()
    monkeypatch.setattr("indexpanel.llm.tokenising._REMEMBERED_BYTES", 0)
    assert encoder.encode(texts)[0].tolist() == expected and len(encoder.words) <= 50


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        load_vocabulary(_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_shards(spark, out_dir, name, by_word):
    generator = TextGenerator(1)
    tokenizer = Tokenizer.from_file(str(_tokenizer_path(name)))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generator.text(50_000),
                *(generator.text(30) for _ in range(200)),
            ]
        )
    ]
    rows += [(500, "repeated row")] * 100 + [(None, "no key")]
    vocabulary = load_vocabulary(_tokenizer_path(name), 70_000, by_word=by_word)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            add_conflicting_columns(make_df(spark, rows[::-1]), "key", "tie", "start"),
            out_dir,
            vocabulary,
        )
    assert spark.read.parquet(f"{out_dir}/shards").count() > 3

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for _, text in rows
    ]
    starts = accumulate(map(len, expected), initial=0)
    actual = [
        tuple(row.values()) for row in records(read_documents(spark, out_dir), "start")
    ]
    assert actual == [
        (key, start, len(ids), ids)
        for (key, _), start, ids in zip(rows, starts, expected)
    ]
    stream = [token_id for ids in expected for token_id in ids]
    chunks = records(read_range(spark, out_dir, 1000, len(stream) - 700), "start")
    assert [token_id for chunk in chunks for token_id in chunk["ids"]] == stream[
        1000:-700
    ]


def test_empty_input_writes_empty_stream_that_is_not_overwritten(
    spark, out_dir, encoder
):
    write_token_files(make_corpus_df(spark, []), out_dir, encoder.vocabulary)
    assert (
        records(read_documents(spark, out_dir), "start")
        == records(read_range(spark, out_dir, 0, 9), "start")
        == []
    )
    with pytest.raises(AnalysisException):
        write_token_files(make_corpus_df(spark, ["a"]), out_dir, encoder.vocabulary)


def test_matches_tokenizer_on_sample_tables(spark, sample_dir, encoder):
    documents = sorted(read(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = []
    start = 0
    for row in documents:
        ids = [*encoder.tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert [
        tuple(row.values())
        for row in records(queries.tokenise_documents(spark, sample_dir))
    ] == expected

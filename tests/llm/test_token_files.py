import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import frames
from tallyhouse.llm.byte_level import TokenizerFile
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.token_files import (
    packed_token_files,
    read_documents,
    read_range,
    write_token_store,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)


@pytest.fixture(scope="module")
def closed_ids():
    tokenizer = Tokenizer.from_str(TokenizerFile.read().content)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(database=None, deadline=None)
@given(*[st.integers(0, 600)] * 3, st.integers(0, 32), st.integers(0, 100))
def test_pack_unpack_round_trips_any_range(count, start, stop, bits, percentile):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**bits, count) >> rng.integers(0, 12, count)).astype(
        np.uint32
    )
    segment = frames.pack(values, percentile)
    assert frames.unpack(segment).tolist() == values.tolist()
    assert frames.unpack(segment, start, stop).tolist() == values[start:stop].tolist()


def test_large_minimum_and_sparse_outliers_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(12_800, dtype=np.uint32) % 8
    values[::64] = 2**32 - 1
    assert 8 * len(frames.pack(values)) / len(values) < 4.5
    assert 8 * len(frames.pack(values, percentile=100)) / len(values) > 32


def test_unpack_rejects_invalid_segment():
    with pytest.raises(ValueError):
        frames.unpack(bytes(100))


def test_token_stream_contains_all_documents_in_id_order(spark, tmp_path, closed_ids):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        *(prose(rng, n) for n in (60_000, 3, 900)),
        "z",
        "z",
        "?",
    ]
    ids = [*range(-3, 3 * (len(texts) - 4), 3), 2**62, 2**62, None]
    path = f"{tmp_path}/store"
    write_token_store(make_documents_df(spark, texts[::-1], ids[::-1]), path, end_id=2)

    stream = []
    for row, doc_id, text in zip(
        collect_by_doc_id(read_documents(spark, path)), ids, texts, strict=True
    ):
        token_ids = closed_ids(text)
        assert row == (
            doc_id,
            len(stream),
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
        )
        stream += token_ids
    chunks = sorted(read_range(spark, path, 5, 70_001).collect())
    assert [token for chunk in chunks for token in chunk.token_ids] == stream[5:70_001]
    with pytest.raises(AnalysisException):
        write_token_store(make_documents_df(spark, ["over"]), path, end_id=2)


def test_empty_store_returns_no_documents(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), f"{tmp_path}/store", end_id=2)
    assert read_documents(spark, f"{tmp_path}/store").count() == 0


def test_sample_checksums_match_reference(spark, sample_dir, closed_ids):
    expected, start = [], 0
    for row in collect_by_doc_id(read_table(spark, sample_dir, "documents")):
        token_ids = closed_ids(row.text)
        expected.append(
            (row.doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert collect_by_doc_id(packed_token_files(spark, sample_dir)) == expected

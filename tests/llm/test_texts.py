import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import row_sums, slices_by_weight
from tallyhouse.llm.texts import TextBatch
from tests.llm.corpora import words

_TEXTS = st.lists(st.none() | st.text("aAbZé😀 \n\x00\x85", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(_TEXTS)
def test_fingerprints_match_iff_words_are_equal(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    hashes, offsets = TextBatch.of(column).lowercased().word_fingerprints()
    expected = [words(text, lower=True) for text in texts]
    assert np.diff(offsets).tolist() == [len(row_words) for row_words in expected]
    all_words = [word for row_words in expected for word in row_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_fingerprint_depends_on_chunk_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    text = " ".join(
        first + second + third
        for first in chunks
        for second in chunks
        for third in chunks
    )
    assert len(set(TextBatch.of(pa.array([text])).word_fingerprints()[0])) == 27


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_item_exceeding_weight_limit_ends_slice():
    assert slices_by_weight(np.array([1, 1, 50, 1, 0]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slices_by_weight(np.array([], int), 10) == []

"""Tests for vocabulary ID assignment and integer bit packing. All text is synthetic test data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.blocks import BLOCK
from tallyhouse.llm.packing import (
    from_planes,
    from_records,
    iter_row_tables,
    to_planes,
    to_records,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.vocabulary import PACKED_TOKENS_SCHEMA, count_words, pack_tokens


@pytest.mark.parametrize(
    "bits", [[0], [8], [22, 19, 19, 19], [32, 32], [7, 57, 57, 33, 1]]
)
@pytest.mark.parametrize("cuts", [[0], [0, 1], [0, 3, 3, 200]])
def test_record_and_plane_encodings_round_trip(bits, cuts):
    rng = np.random.default_rng(1)
    columns = [rng.integers(1 << width, size=cuts[-1]) for width in bits]
    decoded_columns, decoded_offsets = from_records(
        to_records(columns, bits, np.array(cuts)), bits
    )
    assert np.array_equal(decoded_columns, columns) and decoded_offsets.tolist() == cuts
    assert np.array_equal(
        [from_planes(to_planes(column)) for column in columns], columns
    )


def test_value_exceeding_bit_width_raises_overflow_error():
    with pytest.raises(OverflowError):
        to_records([np.array([8])], [3], np.array([0, 1]))


def test_each_word_gets_unique_id_that_maps_to_its_count(spark):
    def make_packed_df(blocks):
        rows = [
            pack_tokens(TextBatch.of(pa.array([" ".join(block)])), 5)
            for block in blocks
        ]
        table = pa.concat_tables(
            pa.table(row, schema=PACKED_TOKENS_SCHEMA) for row in rows
        )
        return spark.createDataFrame(
            table.append_column(BLOCK, pa.array(range(len(rows))))
        )

    training_blocks = [
        [f"w{i % size}" for i in range(80_000)] for size in (70_000, 900, 7)
    ]
    counts = Counter(word for block in training_blocks for word in [*block, None])
    vocabulary, vocabulary_df = count_words(make_packed_df(training_blocks), 5)
    assert (vocabulary.size, vocabulary.total) == (len(counts), counts.total())
    assert vocabulary.reaching(3) == sum(count >= 3 for count in counts.values())

    blocks = [*training_blocks, ["unseen", "w1"]]
    encoded = (
        vocabulary.spell(vocabulary_df, make_packed_df(blocks)).toArrow().sort_by(BLOCK)
    )
    word_ids = np.concatenate(
        [vocabulary.read(row)[0] for row in iter_row_tables(encoded.to_batches())]
    )
    tokens = [word for block in blocks for word in [*block, None]]
    assert vocabulary.count_of(word_ids).tolist() == [counts[word] for word in tokens]
    assert sorted(word_id for _, word_id in set(zip(tokens, word_ids))) == [
        *range(len(counts) + 1)
    ]

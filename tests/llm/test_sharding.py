import heapq
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.sharding import (
    assign_shards,
    balanced_shards,
    allocate_runs,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


def compute_reference_shard_sizes(sizes, num_shards):
    """Return group sizes per shard, assigning groups largest first to the least loaded shard."""
    heap = [(0, shard) for shard in range(num_shards)]
    sizes_by_shard = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        sizes_by_shard[shard].append(size)
    return sizes_by_shard


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 60), max_size=8),
    st.integers(1, 9),
)
def test_run_allocation_matches_per_group_allocation(histogram, num_shards):
    runs = sorted(histogram.items(), reverse=True)
    reference_sizes = compute_reference_shard_sizes(
        Counter(histogram).elements(), num_shards
    )
    expected = [
        [reference_sizes[shard].count(size) for shard in range(num_shards)]
        for size, _ in runs
    ]
    assert list(allocate_runs(runs, num_shards)) == expected


def test_shard_assignment_matches_greedy_reference(spark):
    rng = random.Random(2)
    texts = [
        *(prose(rng, rng.randint(1, 9)) for _ in range(700)),
        *EDGE_CASE_TEXTS,
        *["copy"] * 400,
    ]
    ids = [None, 7, 7, *range(len(texts) - 5), 9, 9]
    rows = assign_shards(
        make_documents_df(spark, texts, ids), 5, keep=["doc_id", "text", "size"]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)

    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text or "", row.shard] += row.size
    assert len(group_sizes) == len({text or "" for text in texts})
    for shard, sizes in compute_reference_shard_sizes(group_sizes.values(), 5).items():
        assert (
            sorted(
                size
                for (_, group_shard), size in group_sizes.items()
                if group_shard == shard
            )
            == sizes[::-1]
        )
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_custom_key_colocates_rows_including_null_keys(spark):
    documents_df = make_documents_df(
        spark, ["aaaa", "b", "cc", "d", "e"], sources=[None, None, "s", "s", ""]
    )
    assigned_df = assign_shards(documents_df, 3, together=F.col("source"))
    assert {row.doc_id: row.shard for row in assigned_df.collect()} == {
        0: 0,
        1: 0,
        2: 1,
        3: 1,
        4: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).count() == 0


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    write_shards(
        make_documents_df(spark, ["long text", "b", "c"]), f"{tmp_path}/out", 2
    )
    second_shard_df = spark.read.parquet(f"{tmp_path}/out/shard=1")
    assert {row.text for row in second_shard_df.collect()} == {"b", "c"}


def test_sample_shards_are_balanced(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    shard_sizes = Counter()
    for row in balanced_shards(spark, sample_dir).collect():
        assert row.text_crc32 == zlib.crc32(texts.pop(row.doc_id).encode())
        shard_sizes[row.shard] += row.size
    assert not texts and len(shard_sizes) == 8
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())

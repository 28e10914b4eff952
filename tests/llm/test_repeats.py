import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.repeats import (
    drop_repeated_passages,
    remove_repeats,
    find_repeat_groups,
    repeated_passage_removal,
)
from tallyhouse.llm.suffix_array import EnhancedSuffixArray
from tallyhouse.llm.texts import TextBatch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    mutate_text,
    prose,
)


def compute_reference_repeat_removal(texts, min_bytes=100):
    """Yield (size in bytes, removed byte count, removed spans, remaining bytes) for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"1" * min_bytes
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield len(data), len(data) - len(remaining), spans, remaining


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    original = prose(rng, 300)
    passage = prose(rng, 60)
    digits = "".join(rng.choices("0123456789", k=200))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 5,
        *(mutate_text(rng, original, rng.randint(1, 20)) for _ in range(30)),
        *(
            prose(rng, 9) + passage[rng.randrange(200) :] + prose(rng, 9)
            for _ in range(40)
        ),
        *(digits[:100], f"<{digits[:100]}>", digits[100:199], f"<{digits[100:199]}>"),
        *(digits[:50], digits[50:100]),
        *("\x00" * 150, "\x00" * 120 + "\x01", "ab" * 90 + "c" + "ab" * 70),
        prose(rng, 40_000) * 2,
    ]
    return rng.sample(corpus, len(corpus))


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=14), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_suffix_array_finds_all_occurrences_of_maximal_repeats(strings, min_length):
    suffixes = [
        (row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string))
    ]
    occurrences = defaultdict(set)
    contexts = defaultdict(set)
    for row, offset in suffixes:
        string = strings[row]
        for end in range(offset + min_length, len(string) + 1):
            occurrences[string[offset:end]].add((row, offset))
            contexts[string[offset:end]].add(
                (string[offset - 1] if offset else row, string[end : end + 1] or row)
            )
    maximal_repeats = [
        key
        for key in occurrences
        if all(len(set(side)) > 1 for side in zip(*contexts[key]))
    ]

    suffix_array = EnhancedSuffixArray.of(
        TextBatch.of(pa.array(strings)), *np.array(suffixes).T
    )
    actual = [
        (length, sorted(suffixes[entry] for entry in suffix_array.order[start:end]))
        for length, start, end in suffix_array.maximal_repeats(min_length).T
    ]
    assert sorted(actual) == sorted(
        (len(key), sorted(occurrences[key])) for key in maximal_repeats
    )


@pytest.mark.parametrize("min_bytes, crowd", [(100, 4096), (100, 6), (8, 50), (50, 1)])
def test_repeat_removal_matches_sliding_window_reference(
    spark, texts, min_bytes, crowd
):
    rows = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts), min_bytes, crowd)
    )
    assert [row[1:] for row in rows] == list(
        compute_reference_repeat_removal(texts, min_bytes)
    )


@pytest.mark.parametrize("crowd", [4096, 6])
def test_repeat_group_lists_all_occurrences_in_corpus(spark, texts, crowd):
    short_texts = [text for text in texts if text and len(text) < 3000]
    encoded = [text.encode() for text in short_texts]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        make_documents_df(spark, short_texts), crowd=crowd
    ).collect():
        groups[row[:3]].append(row[3:])
    assert max(map(len, groups.values())) > 30
    for (doc_id, start, length), occurrences in groups.items():
        lookahead = re.compile(
            b"(?=%s)" % re.escape(encoded[doc_id][start : start + length])
        )
        expected = [
            (i, match.start())
            for i, data in enumerate(encoded)
            for match in lookahead.finditer(data)
        ]
        assert sorted(occurrences) == expected and expected[0] == (doc_id, start)


@pytest.mark.parametrize("crowd", [4096, 2])
def test_long_repeated_passage_forms_single_group(spark, crowd):
    passage = prose(random.Random(19), 500)
    documents_df = make_documents_df(
        spark, [f"<{passage}>", passage, f"(({passage}){passage}"]
    )
    group_key = (0, 1, len(passage.encode()))
    occurrences = [(0, 1), (1, 0), (2, 2), (2, 3 + len(passage.encode()))]
    actual = find_repeat_groups(documents_df, crowd=crowd).collect()
    assert sorted(actual) == [(*group_key, *occurrence) for occurrence in occurrences]


def test_removes_whole_characters_and_drops_fully_duplicated_documents(spark):
    passage = prose(random.Random(12), 60)
    texts = [f"{passage}é", f"{passage}é", f"{passage}è!", None, "", passage]
    documents_df = make_documents_df(spark, texts, ids=[1, 1, 2, 3, 4, None])
    deduplicated_df = drop_repeated_passages(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert [row[:2] for row in collect_by_doc_id(deduplicated_df)] == [
        (1, texts[0]),
        (2, "!"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_sample_digests_match_reference(spark, sample_dir):
    texts = [
        row.text
        for row in collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    ]
    expected = [
        (doc_id, size, removed_count, len(spans), hashlib.sha256(remaining).hexdigest())
        for doc_id, (size, removed_count, spans, remaining) in enumerate(
            compute_reference_repeat_removal(texts)
        )
    ]
    assert collect_by_doc_id(repeated_passage_removal(spark, sample_dir)) == expected

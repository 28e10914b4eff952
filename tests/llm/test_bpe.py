import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import byte_level
from tallyhouse.llm.bpe import automaton_round_trip, decode, encode, load_automaton
from tallyhouse.llm.bpe_automaton import Automaton
from tallyhouse.llm.byte_level import TokenizerFile
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.texts import TextBatch
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df

_FRAGMENTS = [*" \n\t'sStremvld7.é½😀 ́\x1c\x85", "'ll", "  "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(TokenizerFile.read().content)


@pytest.fixture(scope="module")
def automaton():
    return load_automaton()


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
def test_pre_tokenization_matches_reference_tokenizer(library, texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    offsets = byte_level.piece_offsets(batch, [])
    pieces = [
        byte_level.bytes_to_token_string(batch.data[a:b].tobytes())
        for a, b in zip(offsets, offsets[1:])
    ]
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    assert pieces == [piece for text in texts for piece, _ in pre_tokenize(text)]


def apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices([b"a", b"b"] * 4 + vocab[256:], k=2))
        if b"".join(pair) not in vocab:
            merges.append(pair)
            vocab.append(b"".join(pair))
    tokenizer_file = TokenizerFile(
        "", {token: token_id for token_id, token in enumerate(vocab)}, merges, {}
    )
    words = [bytes(rng.choices(b"aab", k=rng.randint(1, 30))) for _ in range(200)]
    ids, offsets = Automaton.compile(tokenizer_file).encode(
        TextBatch.of(pa.array(words))
    )
    for word, token_ids in zip(words, np.split(ids, offsets[1:-1])):
        assert [vocab[token_id] for token_id in token_ids] == apply_merges_in_order(
            word, merges
        )


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, library, automaton):
    rng = random.Random(6)
    all_tokens = [library.decode([token_id]) for token_id in range(50_256)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>'s  <|endoftext|><|endoftext|> b <|endof",
        "text|> it's I'LL 'll",
        "=" * 30_001 + " " * 1000 + "0" * 777,
        "\n".join(all_tokens),
        *("".join(rng.choices(all_tokens, k=2000)).replace(" ", "") for _ in range(20)),
    ]
    encoded_df = encode(make_documents_df(spark, texts), automaton)
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.token_ids for row in collect_by_doc_id(encoded_df)] == expected
    assert [
        row.decoded for row in collect_by_doc_id(decode(encoded_df, automaton))
    ] == [t or "" for t in texts]


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library, automaton):
    truncated_ids = library.encode("a😀").ids[:2]
    rows = [(0, None), (1, truncated_ids), (2, [64, None, -5, 99_999, 65])]
    decoded = collect_by_doc_id(
        decode(make_df(spark, "doc_id long, token_ids array<int>", rows), automaton)
    )
    assert [row.decoded for row in decoded] == ["", library.decode(truncated_ids), "ab"]


def test_handles_null_and_duplicate_doc_ids_and_empty_input(spark, automaton):
    rows = collect_by_doc_id(
        encode(make_documents_df(spark, ["a", "a", None], ids=[1, 1, None]), automaton)
    )
    assert list(map(tuple, rows)) == [(1, [64]), (1, [64]), (None, [])]
    assert (
        decode(encode(make_documents_df(spark, []), automaton), automaton).count() == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *actual in automaton_round_trip(spark, sample_dir).collect():
        ids = library.encode(texts.pop(doc_id), add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
    assert not texts

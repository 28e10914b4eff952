"""All text in these tests, including the insults, is synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.storage.scratch import stage
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    prose,
    words,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting


def write_tables(spark, folder, documents_df, labels):
    with_length_df = documents_df.withColumn("n_chars", F.length("text").cast("long"))
    with_length_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    texts = [(prose if i % 5 else insulting)(rng, 200) for i in range(100)]
    text_with_quote = f"{prose(rng, 150)}\n{texts[3][:400]}\n{prose(rng, 150)}"
    texts += [
        texts[1],
        mutate_text(rng, texts[2], 2),
        text_with_quote,
        *EDGE_CASE_TEXTS,
        texts[4],
        "no id",
    ]
    ids = [*range(len(texts) - 2), 4, None]
    documents_df = make_documents_df(
        spark, texts, ids, [rng.choice(["a", "b", None]) for _ in texts]
    )
    data_dir = write_tables(
        spark, tmp_path, documents_df, [(n, int(n % 5 == 0)) for n in range(80)]
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(stage(transform(spark, results[-1], data_dir)))
    _, non_toxic, doc_deduped, span_deduped, mixed, encoded = (
        result.collect() for result in results
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert Counter(ids) - count_ids(non_toxic) == Counter(range(0, 100, 5))
    assert count_ids(non_toxic) - count_ids(doc_deduped) == Counter(
        [4, 100, 101, texts.index("ONE\n")]
    )
    assert count_ids(span_deduped) == count_ids(doc_deduped)
    assert text_with_quote.replace(texts[3][:400], "") in {
        row.text for row in span_deduped
    }
    assert all(row.n_chars == len(row.text) for row in span_deduped + mixed if row.text)
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (span_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        digests
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_documents_df(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).count() == 0

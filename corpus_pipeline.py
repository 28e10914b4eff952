"""Five-stage pipeline that turns a raw corpus into a tokenized training mix.

Remove toxic documents, near duplicates and repeated passages, then mix the remaining documents by
source weight and tokenize them. Each stage is checkpointed to shared scratch storage, so losing an
executor recomputes at most one stage. A checkpoint is deleted once the next stage completes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip_digests
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.repeats import drop_repeated_passages
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.storage.filesystem import FileSystem, literal_path
from tallyhouse.storage.scratch import (
    new_scratch_path,
    releasing_shuffles,
    scratch_root,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels table. Null and empty texts are kept."""
    return drop_toxic(fit_toxicity(docs, read_table(spark, sf_dir, "labels")), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest doc_id. Null ids and texts are kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that occur earlier in the corpus.

    Fully duplicated documents are dropped; documents that were already empty are kept.
    """
    return _refresh_char_counts(drop_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it. Texts without words are excluded."""
    return _refresh_char_counts(mix_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests for each row. Null texts produce no tokens."""
    return round_trip_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. Every stage but the last preserves all columns."""
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    scratch_fs = FileSystem(spark, scratch_root(spark))
    for name, transform in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark), releasing_shuffles(spark):
            transform(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            scratch_fs.remove(previous_path)
        docs = spark.read.parquet(literal_path(stage_path))
        previous_path = stage_path
    scratch_fs.remove_at_exit(previous_path)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute n_chars from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return docs.withColumn("n_chars", length)

"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tä",
    "ro",
    "vé",
    "dis",
    "pun",
    "shi",
    "gor",
    "bel",
    "Za",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
VOCABULARY = [
    "".join(
        _SYLLABLES[word_id // 14**position % 14]
        for position in range(len(f"{word_id:x}"))
    )
    for word_id in range(3000)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "Ärger ÄRGER ärger",
    "no break here \x00 \x1c\x85 😀 日本語",
    "a b c d",
    "a b c d e",
    "x" * 5000,
    "ha " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size shard slot score kept bucket _block row group label salt key_rows n_tokens component_id "
    "token_ids pieces taken start rank count"
).split()


def prose(draw: random.Random, length: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(draw.choices(VOCABULARY, weights, k=length))


def mutate_text(draw: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[draw.randrange(len(tokens))] = draw.choice(VOCABULARY)
    return " ".join(tokens)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_documents_df(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build a three-partition documents DataFrame with conflicting columns. Default ids start at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
        }
    )
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def collect_by_doc_id(df: DataFrame) -> list:
    """Collect a DataFrame's rows sorted by doc_id, nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0, repr(row))
    )

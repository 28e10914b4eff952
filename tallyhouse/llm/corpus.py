"""Read corpus tables and apply NumPy functions to their text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import slices_by_weight
from tallyhouse.llm.texts import TextBatch
from tallyhouse.sources.tables import location
from tallyhouse.storage.filesystem import literal_path

BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that inputs with many empty texts are still split.
_ROW_BYTES = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, labels or embeddings table from ``data_dir``."""
    return spark.read.parquet(literal_path(location(data_dir, name)))


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def estimate_text_bytes(documents: DataFrame) -> int:
    """Estimate the in-memory size of the documents in bytes, including per-row overhead."""
    size = F.coalesce(
        F.octet_length(F.col("text").cast("string")).cast("long"), F.lit(0)
    )
    return documents.agg(F.sum(size + _ROW_BYTES)).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of doc_id as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled ids by hash and return their doc_id, text and label.

    ``labels`` has doc_id and label columns. Rows with a null in either are dropped, and the maximum
    label per id is used. Only the sampled ids are broadcast, which avoids shuffling the texts.
    """
    by_id = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    ordered = by_id.agg(F.max("label").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(ordered.limit(size)), "doc_id"
    )


def passthrough_columns(
    keep_cols: Sequence[str], computed_cols: Sequence[str]
) -> list[str]:
    """Return the columns in ``keep_cols`` that are not overwritten by a computed column."""
    return [name for name in keep_cols if name.lower() not in computed_cols]


def extended_schema(
    df: DataFrame, keep_cols: Sequence[str], schema: pa.Schema
) -> StructType:
    """Return the schema of ``keep_cols`` in ``df``, with the fields of ``schema`` appended."""
    return StructType([*df.select(*keep_cols).schema, *from_arrow_schema(schema)])


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``batch_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(sizes, batch_bytes):
            yield batch[row_slice]


def map_texts(
    documents: DataFrame,
    func: Callable[[TextBatch], Sequence],
    schema: pa.Schema,
    keep_cols: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per document: ``keep_cols`` plus the columns ``func`` derives from its text."""
    keep_cols = passthrough_columns(keep_cols, schema.names)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            results = pa.record_batch(
                list(func(TextBatch.of(batch["text"]))), schema=schema
            )
            columns = [*batch.select(keep_cols).columns, *results.columns]
            yield pa.record_batch(columns, names=[*keep_cols, *schema.names])

    input_df = documents.select(*passthrough_columns(keep_cols, ["text"]), valid_text())
    return input_df.mapInArrow(
        map_partition, extended_schema(input_df, keep_cols, schema)
    )


def scan_texts(
    documents: DataFrame,
    func: Callable[[Iterator[TextBatch]], Iterable[Sequence]],
    schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's texts. It yields output batches as lists of columns."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            TextBatch.of(batch["text"]) for batch in split_batches(batches, batch_bytes)
        )
        for columns in func(texts):
            yield pa.record_batch(list(columns), schema=schema)

    texts = documents.select(valid_text())
    return texts.mapInArrow(map_partition, from_arrow_schema(schema))

"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Each block is one
seat in the apportionment. Seats are allocated to sources by highest quotient, and the seat sequence
is split into shards, so every shard gets integer quotas close to the targets and rounding errors
do not accumulate. Each source fills its quotas starting from a seeded block, wrapping around for
each additional epoch.

Only the DataFrame API is used. The source table, with one row per source, is the only data
processed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import passthrough_columns, read_table
from tallyhouse.llm.texts import WORD_PATTERN
from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.storage.scratch import checkpoint_result, stage

# Sort each source's documents in 2 ** 12 independent buckets to avoid skew from large sources.
_BUCKET_BITS = 12
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "pieces")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` are assigned cyclically to sources in code point order, nulls last. The total word
    budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its
    own size, and any excess is redistributed to the others by weight. Blocks have ``block_words``
    words, or fewer if the average source would otherwise get fewer than ``min_blocks`` blocks.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    shards: int = 8
    block_words: int = 1024
    min_blocks: int = 1000
    seed: int = 0

    def __post_init__(self):
        counts = (self.max_epochs, self.shards, self.block_words, self.min_blocks)
        if min(self.weights, default=0) <= 0 or min(counts) < 1 or self.budget < 0:
            raise ValueError(
                "Weights and counts must be positive, and the budget not negative."
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each input row's word count (``size``) and number of sampled words (``taken``).

    ``source_size`` and ``target`` describe the row's source. ``pieces`` lists the sampled spans as
    epoch, shard, first word and word count. Null is treated as a separate source. A null or empty
    text has size 0 and is never sampled. Rows with a null or duplicate doc_id are processed
    normally. Ties between quotients go to the earlier source.
    """
    keep = passthrough_columns(keep, _RESULT_COLUMNS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size")
    sort_hash = F.xxhash64(F.lit(config.seed), "doc_id", text)
    bucketed_df = stage(
        documents.select(
            F.struct(*keep, size).alias("row"),
            # Build a non-null join key that sorts the null source last.
            F.expr("coalesce('0' || source, '1') AS source"),
            sort_hash.alias("draw"),
        )
    ).withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS))

    bucket_keys = ["source", "bucket"]
    buckets = bucketed_df.groupBy(*bucket_keys).agg(F.sum("row.size").alias("words"))
    buckets = buckets.select(
        *bucket_keys, _sum_before("words", ["source"], ["bucket"]).alias("cell_start")
    )
    sources = checkpoint_result(
        _source_targets(
            bucketed_df.groupBy("source").agg(F.sum("row.size").alias("source_size")),
            config,
        )
    )
    seats = apportion(sources.select("source", "votes"), config.shards)
    quotas = seats.groupBy("source").agg(
        F.sort_array(F.collect_list("seats")).alias("seats")
    )

    start = F.col("cell_start") + _sum_before("row.size", bucket_keys, ["draw"])
    plan_df = bucketed_df.join(
        buckets.join(checkpoint_result(sources.join(quotas, "source")), "source"),
        bucket_keys,
    )
    plan_df = plan_df.withColumn("start", start).withColumn(
        "pieces", _selected_pieces(config)
    )
    sampled_words = F.aggregate(
        "pieces.words", F.lit(0).cast("long"), lambda acc, words: acc + words
    )
    return plan_df.select(
        "row.*", "source_size", "target", sampled_words.alias("taken"), "pieces"
    )


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix, with the input columns and one row per sampled document and epoch.

    Fully sampled texts are unchanged. If a source's last epoch starts or ends inside a text, only
    the sampled words are retained, so at most two texts per source are trimmed.
    """
    nested_df = documents.select(
        "doc_id", "text", "source", F.struct("*").alias("document")
    )
    plan_df = plan_mix(nested_df, config, keep=["document"])
    epochs_df = plan_df.withColumn("epoch", F.explode(F.array_distinct("pieces.epoch")))
    pieces = F.filter("pieces", lambda piece: piece.epoch == F.col("epoch"))
    sampled_words = F.aggregate(
        pieces, F.lit(0).cast("long"), lambda acc, piece: acc + piece.words
    )

    def extract_text(words: Column) -> Column:
        slices = F.transform(
            pieces, lambda piece: F.slice(words, piece.first_word + 2, piece.words)
        )
        return F.array_join(F.flatten(slices), "")

    # The prepended space makes word n element n + 2. The outer transform splits the text only once.
    words = F.split(F.concat(F.lit(" "), "document.text"), _WORD_START_PATTERN)
    text = F.when(sampled_words == F.col("size"), F.col("document.text"))
    text = text.otherwise(F.transform(F.array(words), extract_text)[0])
    return epochs_df.select(
        F.col("document").withField("text", text).alias("mixed")
    ).select("mixed.*")


def apportion(sources: DataFrame, num_shards: int) -> DataFrame:
    """Return the cumulative ``seats`` of each ``source`` up to and including each ``shard``.

    The total number of seats is the rounded sum of ``votes``. A source's k-th seat has the quotient
    ``votes / (2k - 1)``, and its seats are capped at its votes rounded up. To avoid enumerating
    every seat, each source starts from a guaranteed lower bound: its rounded share of a total
    reduced by one seat per source. Only the few quotients near the cutoff are ranked.
    """
    global_window = Window.partitionBy()
    source_shards = sources.select(
        "*",
        F.sum("votes").over(global_window).alias("all_votes"),
        F.count("*").over(global_window).alias("rivals"),
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    cumulative_seats = F.expr(f"floor(all_votes + 0.5d) * (shard + 1) div {num_shards}")

    def round_quota(total_seats: Column) -> Column:
        share = F.coalesce(F.try_divide("votes", "all_votes"), F.lit(0))
        return F.least(
            F.floor(share * F.greatest(total_seats, F.lit(0)) + 0.5), F.ceil("votes")
        )

    shard_window = Window.partitionBy("shard")
    candidates = (
        source_shards.withColumn(
            "sure", round_quota(cumulative_seats - F.col("rivals"))
        )
        .withColumn("open", cumulative_seats - F.sum("sure").over(shard_window))
        .withColumn(
            "seat",
            F.explode(
                F.sequence("sure", round_quota(cumulative_seats + F.col("rivals")))
            ),
        )
    )
    quotient = F.when(
        F.col("seat") > F.col("sure"), F.col("votes") / (2 * F.col("seat") - 1)
    )
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc_nulls_last(), "source")
    )
    allocated_df = candidates.withColumn("rank", rank).filter(
        "seat = sure OR rank <= open"
    )
    return allocated_df.groupBy("source", "shard").agg(F.max("seat").alias("seats"))


def _source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, block count and target in blocks (``votes``)."""
    global_window = Window.partitionBy()
    weight_index = (F.row_number().over(global_window.orderBy("source")) - 1) % len(
        config.weights
    )
    weighted_df = sources.withColumns(
        {
            "weight": F.lit([float(weight) for weight in config.weights])[weight_index],
            "ceiling": F.col("source_size") * float(config.max_epochs),
        }
    )
    # Water-filling: a row's level is the words per unit of weight left for the remaining sources if
    # only the preceding ones are capped. The maximum level leaves nothing to redistribute.
    order = [F.col("ceiling") / F.col("weight"), "source"]
    budget = F.sum("source_size").over(global_window) * config.budget
    remaining_words = budget - _sum_before("ceiling", [], order)
    remaining_weight = F.sum("weight").over(global_window) - _sum_before(
        "weight", [], order
    )
    target = F.least("ceiling", F.col("weight") * F.max("level").over(global_window))
    max_block_words = F.greatest(
        F.floor(F.avg("target").over(global_window) / config.min_blocks), F.lit(1)
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    return (
        weighted_df.withColumn("level", remaining_words / remaining_weight)
        .select("source", "source_size", target.alias("target"))
        .withColumn("block_words", F.least(max_block_words, F.lit(config.block_words)))
        .withColumn("blocks", F.expr("(source_size + block_words - 1) div block_words"))
        .withColumn("votes", epochs * F.col("blocks"))
    )


def _selected_pieces(config: MixConfig) -> Column:
    """Return the sampled spans of the document at word offset ``start`` within its source."""
    start = F.col("start")
    size = F.col("row.size")
    block_words = F.col("block_words")
    start_block = F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.col("blocks"))

    def build_piece(epoch: Column, block: Column) -> Column:
        seat = epoch * F.col("blocks") + F.pmod(block - start_block, F.col("blocks"))
        first = F.greatest(block * block_words - start, F.lit(0))
        end = F.least((block + 1) * block_words - start, size)
        shard = F.size(
            F.filter("seats", lambda cumulative_seats: cumulative_seats <= seat)
        )
        fields = {
            "epoch": epoch,
            "shard": shard,
            "first_word": first,
            "words": end - first,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    blocks = F.expr(
        "sequence(start div block_words, (start + row.size - 1) div block_words)"
    )
    epochs = F.filter(
        F.sequence(F.lit(0), F.lit(config.max_epochs - 1)), lambda _: size > 0
    )
    candidates = F.transform(
        epochs,
        lambda epoch: F.transform(blocks, lambda block: build_piece(epoch, block)),
    )
    return F.filter(F.flatten(candidates), lambda piece: piece.shard < config.shards)


def _sum_before(
    column: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    return F.coalesce(F.sum(column).over(preceding_rows_window(keys, order)), F.lit(0))


def apportioned_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents")).drop("pieces")

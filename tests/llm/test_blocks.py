import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import BLOCK, Blocks, block_for_doc_id


def make_skewed_documents(spark, hot_id: str):
    """Build 3,000 distinct texts, a third of which share one doc_id."""
    doc_id_expr = f"if(id % 3 = 0, {hot_id}, id) AS doc_id"
    return spark.range(3000).selectExpr(doc_id_expr, "'text ' || id AS text")


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_skewed_id_is_distributed_across_blocks(spark, hot_id):
    blocks = Blocks.of(make_skewed_documents(spark, hot_id), size=4096)
    sizes = [row["count"] for row in blocks.rows.groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 200


def test_by_id_assigns_blocks_from_doc_id_only(spark):
    blocks = Blocks.of(make_skewed_documents(spark, "NULL"), size=4096, by_id=True)
    assert (
        blocks.rows.filter(F.col(BLOCK) == block_for_doc_id(blocks.count)).count()
        == 3000
    )

"""A keyed store on disk that takes batches of puts.

Every batch adds one folder with the cells that it wrote; nothing older is
rewritten.  A cell's current value is that of its greatest ``seq`` over all
batches.  Each written cell also notes the ``seq`` that it met in the store, so a
batch's effect can be reported at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keyed import CELL, compact
from tessera.streaming.sinks import commit, committed, read_batches, write_batch

SCHEMA = ("row_key string, family string, qualifier string, value string, seq bigint, n_versions bigint, "
          "met_seq bigint")


def put_batch(puts: DataFrame, store: str, batch_id: int) -> None:
    """Apply one batch of puts; a batch that was applied before changes nothing."""
    spark = puts.sparkSession
    if committed(spark, store, batch_id):
        return
    new = compact(puts)
    met = (read_batches(spark, store, SCHEMA).join(new.select(CELL), CELL, "left_semi")
           .groupBy(CELL).agg(F.max("seq").alias("met_seq")))
    write_batch(new.join(met, CELL, "left"), store, batch_id)
    commit(spark, store, batch_id)


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """``row_key, family, qualifier, value, seq`` of every cell in the store."""
    return compact(read_batches(spark, store, SCHEMA)).drop("n_versions")


def batch_report(spark: SparkSession, store: str) -> DataFrame:
    """Per batch: puts, cells created, updated and kept, and cells in the store afterwards."""
    fresh, newer = F.col("met_seq").isNull(), F.col("seq") > F.col("met_seq")
    per_batch = read_batches(spark, store, SCHEMA).groupBy("batch_id").agg(
        F.sum("n_versions").alias("n_puts"), F.count_if(fresh).alias("n_created"),
        F.count_if(newer).alias("n_updated"), F.count_if(~newer).alias("n_kept"))
    return per_batch.withColumn("n_cells", F.sum("n_created").over(Window.orderBy("batch_id")))

"""Frequent items of an endless stream in a summary of fixed size.

The summary is that of Misra and Gries in its mergeable form (Agarwal et al., 2012).
A batch's exact counts are added to the kept counters; when more than ``size`` items
have one, the count of the next item is taken off all, and those at zero are dropped.
What was taken off in total, at most one part in ``size`` of all occurrences, bounds how
much a count can be too low, whatever the order and the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.sinks import commit, committed, committed_ids, read_batches, write_batch

SUMMARY_SCHEMA = "item string, n bigint"
TOTAL_SCHEMA = "total bigint, taken_off bigint"


class FrequentItems:
    """Keeps at most ``size`` counters under ``path``, a new version with every batch; the latest one is valid."""

    def __init__(self, path: str, size: int = 200_000):
        self.counters, self.totals, self.size = f"{path}/counters", f"{path}/totals", size

    def _latest(self, spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
        ids = [i for i in committed_ids(spark, self.totals) if before is None or i < before]
        return spark.read.schema(schema).parquet(f"{path}/batch_id={ids[-1]}") if ids else spark.createDataFrame([], schema)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Merge a batch's ``item, n``; a batch that was merged before is passed over."""
        spark = counts.sparkSession
        if committed(spark, self.totals, batch_id):
            return
        counts = counts.select("item", "n").persist()
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
        both = counts.unionByName(self._latest(spark, self.counters, SUMMARY_SCHEMA, batch_id)).groupBy("item").agg(F.sum("n").alias("n")).where("n > 0")
        top = both.orderBy(F.desc("n"), "item").limit(self.size + 1).persist()
        off = top.agg(F.when(F.count(F.lit(1)) > self.size, F.min("n")).otherwise(0)).head()[0]
        write_batch(top.select("item", (F.col("n") - off).alias("n")).where("n > 0"), self.counters, batch_id)
        old = self._latest(spark, self.totals, TOTAL_SCHEMA, batch_id)
        new = total.withColumn("taken_off", F.lit(off)).unionByName(old)
        write_batch(new.agg(F.sum("total").alias("total"), F.sum("taken_off").alias("taken_off")).coalesce(1), self.totals, batch_id)
        commit(spark, self.counters, batch_id)
        commit(spark, self.totals, batch_id)
        top.unpersist()
        counts.unpersist()

    def frequent(self, spark: SparkSession, share: float) -> DataFrame:
        """``item, n`` of all items that may make up ``share`` of the occurrences; ``n`` is the middle of its bounds."""
        state = self._latest(spark, self.totals, TOTAL_SCHEMA).head()
        total, off = state if state else (0, 0)
        counters = self._latest(spark, self.counters, SUMMARY_SCHEMA)
        return counters.where(F.col("n") + off >= share * total).select("item", (F.col("n") + F.lit(off // 2)).alias("n"))

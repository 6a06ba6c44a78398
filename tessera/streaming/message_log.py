"""Exactly-once log of first deliveries from a stream with redeliveries.

Each micro-batch is reduced to one row per message at its earliest arrival
(set-based, so the order of rows inside a batch does not matter) and compared
with what earlier batches logged.  The log holds changes: a new message is one
row with sign 1; a copy that arrived earlier than the logged one, but is read in
a later batch, takes the logged row back (sign -1) and adds the earlier one.
Sums over signs therefore equal those of a single run, whatever order the input
comes in.  Delivery counts of every batch are kept apart, so redeliveries that
arrive after a message was logged still count.

The log is also a stream source (``changes_stream``) for the counting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.stream_batch import first_deliveries
from tessera.streaming.sinks import commit, committed, committed_ids, read_batches, write_batch

MESSAGE_SCHEMA = "msg_id bigint, source string, event_ts timestamp, value string, arrival_ts timestamp"
CHANGE_SCHEMA = f"{MESSAGE_SCHEMA}, sign int"
FIELDS = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]


def changes(firsts: DataFrame, logged: DataFrame) -> DataFrame:
    """What the first deliveries of a batch change in the log (both ``MESSAGE_SCHEMA``): ``CHANGE_SCHEMA``."""
    old = (logged.join(firsts.select("msg_id"), "msg_id", "left_semi")
           .groupBy("msg_id").agg(F.min_by(F.struct(*FIELDS), "arrival_ts").alias("old")))
    new = F.struct(*FIELDS, F.lit(1).alias("sign"))
    back = F.struct(*[F.col(f"old.{c}").alias(c) for c in FIELDS], F.lit(-1).alias("sign"))
    both = F.when(F.col("old").isNull(), F.array(new)).when(F.col("arrival_ts") < F.col("old.arrival_ts"), F.array(back, new))
    return firsts.join(old, "msg_id", "left").select(F.explode(both).alias("c")).select("c.*")


class MessageLog:
    """A folder holding ``messages/`` (first deliveries), ``deliveries/`` and ``batches/``."""

    def __init__(self, root: str):
        self.root = root
        self.messages_path = f"{root}/messages"
        self.deliveries_path = f"{root}/deliveries"
        self.batches_path = f"{root}/batches"

    def _logged(self, spark: SparkSession, before: int) -> DataFrame:
        """Every row that was once a message's first delivery; the earliest of a message is the valid one."""
        paths = [f"{self.messages_path}/batch_id={i}" for i in committed_ids(spark, self.batches_path) if i < before]
        rows = spark.read.schema(CHANGE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CHANGE_SCHEMA)
        return rows.where("sign = 1").drop("sign")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: log what the batch changes exactly once.

        The batch index entry is written last and marks the batch committed;
        messages and delivery counts of an uncommitted batch are rewritten
        when the batch is replayed.
        """
        spark = batch.sparkSession
        if committed(spark, self.batches_path, batch_id):
            return
        firsts = first_deliveries(batch).persist()
        lo_hi = firsts.agg(F.min("arrival_ts").alias("min_arrival"), F.max("arrival_ts").alias("max_arrival"))
        write_batch(changes(firsts.select(*FIELDS), self._logged(spark, batch_id)), self.messages_path, batch_id)
        write_batch(firsts.select("msg_id", "deliveries", "arrival_ts"), self.deliveries_path, batch_id)
        write_batch(lo_hi.coalesce(1), self.batches_path, batch_id)
        for path in (self.messages_path, self.deliveries_path, self.batches_path):
            commit(spark, path, batch_id)
        firsts.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str = "2 seconds") -> StreamingQuery:
        w = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        return w.start()

    def changes_stream(self, spark: SparkSession) -> DataFrame:
        """The log as a stream: first deliveries that were added (sign 1) or taken back (sign -1)."""
        return spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{self.messages_path}/batch_id=*")

    def messages(self, spark: SparkSession) -> DataFrame:
        """Logged messages (batch read): ``msg_id, source, event_ts, value, arrival_ts``."""
        return self.table(spark).select("msg_id", "source", "event_ts", "value",
                                        F.col("first_arrival_ts").alias("arrival_ts"))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per message with its first arrival and total deliveries so far."""
        counts = (read_batches(spark, self.deliveries_path, "msg_id bigint, deliveries bigint, arrival_ts timestamp")
                  .groupBy("msg_id").agg(F.sum("deliveries").alias("deliveries"),
                                         F.min("arrival_ts").alias("first_arrival_ts")))
        logged = (read_batches(spark, self.messages_path, CHANGE_SCHEMA).where("sign = 1")
                  .withColumnRenamed("arrival_ts", "first_arrival_ts"))
        return logged.join(counts, ["msg_id", "first_arrival_ts"]).select(
            "msg_id", "source", "event_ts", "value", "first_arrival_ts", "deliveries")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

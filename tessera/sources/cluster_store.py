"""Clusters of linked items, kept on disk and brought up to date as new links arrive.

An item's label is the smallest id of its cluster.  Each batch of links is merged
into the saved labels and adds one folder with the items that are new or got another
label; nothing older is rewritten and no earlier link is read again.  Clusters only
ever grow together, so labels only get smaller: the smallest label that was written
for an item is its current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.streaming.sinks import commit, committed, committed_ids, read_batches, write_batch

SCHEMA = "id bigint, label bigint, old_label bigint"


def current_clusters(spark: SparkSession, store: str) -> DataFrame:
    """``id, label`` of every item in the store."""
    return read_batches(spark, store, SCHEMA).groupBy("id").agg(F.min("label").alias("label"))


def link_groups(members: DataFrame, store: str, batch_id: int) -> None:
    """Link all items that share a group; a batch that was applied before changes nothing.

    ``members`` has the columns ``group_id, id``.  An item alone in its group is just
    added.  Only the labels that meet in a group are connected with each other, so the
    work follows the saved labels and the new links, not the links of earlier batches.
    No label table is broadcast: over many batches these copies would add up in the driver.
    """
    spark = members.sparkSession
    if committed(spark, store, batch_id):
        return
    saved = current_clusters(spark, store)
    met = (members.select("group_id", "id").join(saved.hint("merge"), "id", "left")
           .select("group_id", "id", F.col("label").isNull().alias("is_new"), F.coalesce("label", "id").alias("a")).checkpoint())
    links = met.join(met.groupBy("group_id").agg(F.min("a").alias("b")).hint("merge"), "group_id").where("a <> b").select("a", "b")
    changed = met.where("is_new").select("id", F.col("id").alias("label"), F.lit(None).cast("long").alias("old_label")).distinct()
    if not links.isEmpty():
        merged = (connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), links).where("id <> component")
                  .select(F.col("id").alias("label"), "component"))
        known = saved.select("id", "label", F.col("label").alias("old_label"))
        changed = (known.unionByName(changed).join(merged.hint("merge"), "label", "left").where("component is not null or old_label is null")
                   .select("id", F.coalesce("component", "label").alias("label"), "old_label"))
    write_batch(changed, store, batch_id)
    commit(spark, store, batch_id)


def growth_report(spark: SparkSession, store: str) -> DataFrame:
    """Per batch, afterwards: ``n_items, n_clusters, n_largest`` and ``n_relabelled``, the earlier items with a new label.

    All of it comes from the written changes.  A cluster's size is the sum of items
    that took its label less those that lost it, and the largest size never falls.
    """
    rows = read_batches(spark, store, SCHEMA)
    first, lost = F.col("old_label").isNull(), F.col("old_label") == F.col("id")
    changes = rows.groupBy("batch_id").agg(
        F.count_if(first).alias("new_items"), F.count_if(~first).alias("n_relabelled"),
        (F.count_if(first & (F.col("label") == F.col("id"))) - F.count_if(lost)).alias("new_clusters"))
    moves = (rows.select("batch_id", "label", F.lit(1).alias("n"))
             .unionByName(rows.where("old_label is not null").select("batch_id", F.col("old_label").alias("label"), F.lit(-1).alias("n")))
             .groupBy("label", "batch_id").agg(F.sum("n").alias("n")))
    sizes = (moves.withColumn("size", F.sum("n").over(Window.partitionBy("label").orderBy("batch_id")))
             .groupBy("batch_id").agg(F.max("size").alias("size")))
    batches = spark.createDataFrame([(i,) for i in committed_ids(spark, store)], "batch_id bigint")  # some changed nothing
    so_far = Window.orderBy("batch_id")
    return (batches.join(changes, "batch_id", "left").join(sizes, "batch_id", "left")
            .select("batch_id", F.sum("new_items").over(so_far).alias("n_items"), F.sum("new_clusters").over(so_far).alias("n_clusters"),
                    F.max("size").over(so_far).alias("n_largest"), F.coalesce("n_relabelled", F.lit(0)).alias("n_relabelled")))

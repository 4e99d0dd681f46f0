"""Tables maintained from streams, in one of two ways.

Aggregates that can be merged (counts, sums, extremes) need no state store:
each micro-batch is aggregated by itself, and the current table merges what the
batches wrote. No key is held in memory, however many there are.

Other stateful aggregations run in ``update`` mode: Spark keeps the running
aggregate per key in its checkpointed state store and emits, per micro-batch,
only the keys that changed, with their full current values. Each micro-batch
is written to its own folder named by the batch id, so a batch replayed after
a restart overwrites exactly its own output and no row is counted twice. The
current table is then the latest emitted row per key. Both ways write batches so.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(root: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """``foreachBatch`` function writing each micro-batch to ``root/batch=<id>`` (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")

    return write


def start_update_stream(aggregated: DataFrame, root: str, checkpoint: str, name: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``aggregated`` (a streaming aggregation) in update mode into the table at ``root``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_merging_stream(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], root: str, checkpoint: str,
                         name: str, available_now: bool = True) -> StreamingQuery:
    """Aggregate each micro-batch of ``rows`` by itself into the table at ``root``; ``merged_rows`` puts them together."""
    writer = (
        rows.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(root, aggregate))
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def merged_rows(spark: SparkSession, root: str, key, merges: dict[str, Callable]) -> DataFrame:
    """One row per key over all written micro-batches; ``merges`` names the function that merges each column."""
    return spark.read.parquet(root).groupBy(*key).agg(*[merge(c).alias(c) for c, merge in merges.items()])


def current_rows(spark: SparkSession, root: str, key) -> DataFrame:
    """Latest emitted row per key across all written micro-batches (null key parts compare equal)."""
    rows = spark.read.parquet(root)
    values = [c for c in rows.columns if c not in key and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*key).agg(latest.alias("_v")).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])

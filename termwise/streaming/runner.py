"""Structured Streaming helpers for writing to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termwise.session import (
    create_local_df,
    scratch_scope,
    setting,
    get_shuffle_partitions,
)
from termwise.sources import files
from termwise.sources.warehouse import MicroBatch, Warehouse

# Keep this low: aggregation state is only a few counters per day, and each state partition writes a file per batch.
STATE_PARTITIONS = 4

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``files_per_batch`` limits the number of files per micro-batch. ``every`` is a processing-time interval, such as
    "1 minute"; when it is set, the query runs indefinitely.
    """

    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> None:
    """Run a streaming query, calling ``on_batch`` for each micro-batch.

    ``on_batch`` must be idempotent because the last batch may be replayed after a restart. Intermediate results are
    cleaned up after each batch. If no input file has ever arrived, ``on_batch`` is called once with an empty batch so
    that the output is still created.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.checkpoint(name)
    aqe_enabled = spark.conf.get(_AQE_ENABLED_KEY)
    shuffle_partitions = get_shuffle_partitions(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for streaming queries. Restore the setting, since the callback runs ordinary batch queries.
        with setting(
            batch_df.sparkSession, _AQE_ENABLED_KEY, aqe_enabled
        ), scratch_scope(spark):
            on_batch(
                batch_df,
                MicroBatch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    # The number of state partitions is fixed by this setting when the query starts.
    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        STATE_PARTITIONS if mode == "complete" else shuffle_partitions,
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.get_last_matching_name(spark, f"{checkpoint_path}/commits/[0-9]*"):
        on_batch(
            create_local_df(spark, [], stream_df.schema), MicroBatch("no-input", 0)
        )


def run_streaming_aggregation(
    agg_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a complete-mode aggregation, overwriting table ``name`` with ``transform(agg_df)`` on each micro-batch.

    Intended for aggregations whose state grows only with time, not with input volume.
    """
    table = warehouse.table(name)
    for_each_batch(
        agg_df,
        warehouse,
        name,
        lambda batch_df, _: table.replace(transform(batch_df)),
        trigger_config,
        mode="complete",
    )
    return table.read()

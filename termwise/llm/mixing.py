"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is sampled
independently from a Poisson distribution with that mean, so no source needs to be ranked or collected. A small source
with a large weight would overload the few tasks that read it, so its documents are repartitioned before replication.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from termwise.llm.frames import (
    broadcast_if_small,
    pack_row_struct,
    stored,
    stored_size,
    deterministic_uniform,
)
from termwise.session import create_local_df, get_shuffle_partitions

MAX_RATE_IN_PLACE = 8.0
RUN_BYTES = 16 << 20
_ADDED_COLUMNS = ("repetition_rate", "copy_no", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample and randomly order documents so that each source's expected share of bytes matches its weight.

    See :func:`repetition_rates` for the targets. If ``annotate`` is true, each copy also gets its source's
    ``repetition_rate``, a zero-based ``copy_no`` and the ``shuffle_key`` used to sort the result globally. Copy counts
    and order depend only on the documents and ``seed``, not on the input partitioning.

    A null source is treated as a separate source. Null text is treated as empty, and texts are never truncated.
    Sampling is keyed on ID, source and text, so rows with null IDs are still sampled independently, and duplicate rows
    each get the same copy count. Empty input returns an empty DataFrame.
    """
    rates_df = broadcast_if_small(
        repetition_rates(docs, weights, temperature, epochs).select(
            "source", "repetition_rate"
        )
    )
    sampled_df = (
        pack_row_struct(docs, *(_ADDED_COLUMNS if annotate else ()))
        .join(rates_df, col("row.source").eqNullSafe(col("source")))
        .withColumn(
            "identity", xxhash64(lit(seed), "row.doc_id", "row.source", "row.text")
        )
        .withColumn(
            "copies",
            poisson_quantile(deterministic_uniform("identity"), col("repetition_rate")),
        )
    )
    runs_df = sampled_df.withColumn("first_copy", lit(0))
    is_high_rate = col("repetition_rate") > MAX_RATE_IN_PLACE
    if not rates_df.filter(is_high_rate).isEmpty():
        runs_df = runs_df.filter(~is_high_rate).unionByName(
            _distribute_copy_runs(sampled_df.filter(is_high_rate))
        )
    replicated_df = (
        runs_df.select(
            "*", posexplode(array_repeat(lit(True), "copies")).alias("at", "drawn")
        )
        .withColumn("copy_no", col("first_copy") + col("at"))
        .select(
            "row",
            "repetition_rate",
            "copy_no",
            xxhash64("identity", "copy_no").alias("shuffle_key"),
        )
    )
    return _in_key_order(replicated_df).select(
        "row.*", *(_ADDED_COLUMNS if annotate else ())
    )


def _distribute_copy_runs(sampled_df: DataFrame) -> DataFrame:
    """Split each document's copies into runs of about ``RUN_BYTES`` and repartition the runs across all tasks."""
    run_length = ceil(RUN_BYTES / stored_size("row.text")).cast("int")
    run_offsets = sequence(lit(0), greatest(col("copies") - 1, lit(0)), run_length)
    return (
        sampled_df.withColumn("first_copy", explode(run_offsets))
        .withColumn("copies", least(run_length, col("copies") - col("first_copy")))
        .repartition(
            get_shuffle_partitions(sampled_df.sparkSession), "identity", "first_copy"
        )
    )


def _in_key_order(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. Keys are uniform, so equal-width ranges balance without a sampling pass."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + (1 << 31)) * num_partitions, 32
    )
    return df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` in bytes, its ``target_share`` and the required ``repetition_rate``.

    The target output size is ``epochs`` times the input size. ``weights`` are normalized to sum to 1 over the sources
    present, and sources with no weight are excluded from the mix. If ``weights`` is omitted, shares are proportional
    to ``size ** (1 / temperature)``, which downweights dominant sources and upweights small ones.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative."
        )
    sizes_df = stored(docs.groupBy("source").agg(F.sum(stored_size()).alias("size")))
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup_df = create_local_df(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        weighted_df = sizes_df.join(
            weight_lookup_df, col("source").eqNullSafe(col("name")), "left"
        )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce("weight", lit(0.0)) / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return weighted_df.select(
        "source", "size", share.alias("target_share"), rate.alias("repetition_rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where the tail probability
    is far smaller than the spacing of doubles just below 1.
    """

    def accumulate_cdf(state: Column, count: Column) -> Column:
        cdf = state["below"] + exp(state["log_term"])
        return struct(
            (state["log_term"] + log(mean / count)).alias("log_term"),
            cdf.alias("below"),
            when(cdf <= probability, count)
            .otherwise(state["quantile"])
            .alias("quantile"),
        )

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 12).cast("int"))
    initial_state = struct(
        (-mean).alias("log_term"), lit(0.0).alias("below"), lit(0).alias("quantile")
    )
    return aggregate(
        counts, initial_state, accumulate_cdf, lambda state: state["quantile"]
    )

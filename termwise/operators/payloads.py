"""Write and parse the prediction log's JSON payloads, whose keys vary across model versions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, from_json

from termwise.functions.expressions import (
    array_literal,
    literal,
    aliased_columns,
    is_in,
)
from termwise.functions.text import json_string
from termwise.operators.keys import top_per_group
from termwise.schema import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS, to_ddl
from termwise.session import collect_at_most

RECENT_ROWS = 1_000

# Parse categorical inputs as variants because a string column would coerce any JSON value to text.
_PAYLOAD = to_ddl(
    {
        **dict.fromkeys(NUMERIC_INPUTS, "double"),
        **dict.fromkeys(CATEGORICAL_INPUTS, "variant"),
    }
)


def to_log_rows(scored: DataFrame) -> DataFrame:
    """Convert scored request records to log rows, without ids. The payload contains only the model inputs."""
    return scored.selectExpr(
        "current_timestamp() AS logged_at_utc",
        "model_version",
        f"to_json(struct({', '.join(MODEL_INPUTS)})) AS features",
        "persistence_probability",
        "risk_category",
        "request_id",
        "record_no",
    )


def expand_payloads(log: DataFrame) -> DataFrame:
    """Flatten ``features`` into one column per model input. A missing or mistyped value nulls only its own column."""
    parsed = log.withColumn(
        "features", from_json("features", _PAYLOAD, {"allowNonNumericNumbers": "false"})
    )
    return parsed.selectExpr(
        *(name for name in log.columns if name != "features"),
        *(f"features.{name}" for name in NUMERIC_INPUTS),
        *(
            f"{json_string(f'features.{name}')} AS {name}"
            for name in CATEGORICAL_INPUTS
        ),
    )


def newest(log: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows by id. Unlike the logged timestamps, ids are unique and in insertion order.

    The cutoff is computed from the id column alone, so the payload scan can skip all older rows.
    """
    (cutoff,) = (
        log.select("id").orderBy(desc("id")).limit(limit).selectExpr("min(id)").first()
    )
    return log.filter(col("id") >= cutoff)


def latest_per_version(
    log: DataFrame, versions: Collection[str], limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest ``limit`` rows by id for each of the given model versions."""
    ids = log.filter(is_in("model_version", versions)).select("model_version", "id")
    cutoffs = (
        top_per_group(ids, ["model_version"], "id DESC", limit, "age")
        .groupBy("model_version")
        .min("id")
    )
    predicates = [
        f"(model_version = {literal(version)} AND id >= {cutoff})"
        for version, cutoff in collect_at_most(cutoffs, len(versions), "versions")
    ]
    return log.filter(" OR ".join(predicates) or "false")


def payload_key_counts(log: DataFrame) -> DataFrame:
    """Count present, null and missing values per version for each model input and any other top-level key."""
    entries = log.selectExpr(
        "model_version", "explode(from_json(features, 'map<string, string>'))"
    )
    observed_keys = entries.selectExpr(
        "model_version", "key AS payload_key", "value IS NOT NULL AS has_value"
    )
    row_counts = log.groupBy("model_version").agg(*aliased_columns(n_rows="count(*)"))
    expected_keys = row_counts.selectExpr(
        "model_version",
        f"explode({array_literal(MODEL_INPUTS)}) AS payload_key",
        "boolean(NULL) AS has_value",
    )
    key_counts = (
        observed_keys.unionByName(expected_keys)
        .groupBy("model_version", "payload_key")
        .agg(
            *aliased_columns(
                n_present="count_if(has_value)", n_null="count_if(NOT has_value)"
            )
        )
    )
    return key_counts.join(row_counts, "model_version").selectExpr(
        "model_version",
        "payload_key",
        f"{is_in('payload_key', MODEL_INPUTS)} AS is_model_input",
        "n_present",
        "n_null",
        "n_rows - n_present - n_null AS n_missing",
    )

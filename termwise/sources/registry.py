"""Model registry backed by three tables: ``model_versions``, ``model_weights`` and ``model_nodes``.

A model is registered once it has a row in ``model_versions``. The latest version is the *serving model*.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asc, desc

from termwise.errors import NoModelError
from termwise.functions.expressions import literal
from termwise.models.saved import (
    ENSEMBLE,
    LOGISTIC,
    MEMBER_TYPES,
    Calibration,
    LogisticMember,
    Predictor,
    RiskCutoffs,
    SavedModel,
    TreeMember,
    Weight,
)
from termwise.operators.drift import Baseline
from termwise.schema import TABLES, to_ddl
from termwise.session import run_in_parallel, create_local_df
from termwise.sources.inputs import Inputs
from termwise.sources.warehouse import Table, Warehouse

VERSION_FORMAT = "%Y%m%d-%H%M%S"

# Number of models loaded and scored per batch when comparing all versions.
MODELS_AT_ONCE = 8


class ModelRegistry:
    """Loads saved models from a job's inputs."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs

    def versions(self) -> list[str]:
        """Return all versions, oldest first. The list may be empty."""
        return sorted(
            row.model_version
            for row in self._versions().select("model_version").collect()
        )

    def serving_version(self) -> str | None:
        """Return the latest version, or None if the registry is empty."""
        return self._versions().selectExpr("max(model_version)").first()[0]

    def newest(self, model_type: str | None = None) -> SavedModel:
        """Load the serving model, or the latest model of ``model_type`` if given."""
        return self._load(*self._rows(model_type, desc))

    def oldest(self, model_type: str | None = None) -> SavedModel:
        """Load the earliest model, optionally filtered by ``model_type``."""
        return self._load(*self._rows(model_type, asc))

    def version(self, version: str) -> SavedModel:
        """Load a model by version."""
        row = self._versions().where(f"model_version = {literal(version)}").first()
        if row is None:
            raise NoModelError(f"There is no saved model {version}.")
        return self._load(row)

    def every_model(self) -> Iterator[list[SavedModel]]:
        """Yield all models, oldest first, in batches to limit memory use."""
        for rows in batched(self._rows(), MODELS_AT_ONCE):
            yield run_in_parallel(
                self._inputs.spark, [partial(self._load, row) for row in rows]
            )

    def baselines(self) -> dict[str, Baseline]:
        """Return the drift baseline of every version, oldest first, without loading the models."""
        return {row.model_version: _parse_baseline(row) for row in self._rows()}

    def serving_baseline(self) -> tuple[str, Baseline]:
        """Return the serving version and its drift baseline."""
        (row,) = self._rows(first_by=desc)
        return row.model_version, _parse_baseline(row)

    def _versions(self) -> DataFrame:
        if self._inputs.has("model_versions"):
            return self._inputs.table("model_versions")
        return create_local_df(self._inputs.spark, [], to_ddl(TABLES["model_versions"]))

    def _rows(
        self,
        model_type: str | None = None,
        first_by: Callable[[str], Column] | None = None,
    ) -> list[Row]:
        """Collect the matching version rows, oldest first, or only the first row when sorted by ``first_by``."""
        versions = self._versions().where(
            f"model_type = {literal(model_type)}" if model_type else "true"
        )
        if first_by:
            rows = versions.orderBy(first_by("model_version")).take(1)
        else:
            rows = sorted(versions.collect())
        if not rows:
            description = f"{model_type} model" if model_type else "model"
            raise NoModelError(
                f"No saved {description} in {self._inputs}; run train_and_publish first."
            )
        return rows

    def _load(self, row: Row) -> SavedModel:
        def read_for_version(name: str) -> DataFrame:
            return (
                self._inputs.table(name)
                .where(f"model_version = {literal(row.model_version)}")
                .drop("model_version")
            )

        members = {}
        if row.model_type in (LOGISTIC, ENSEMBLE) and (
            weights := sorted(read_for_version("model_weights").collect())
        ):
            members[LOGISTIC] = LogisticMember(
                row.intercept, tuple(Weight(*values) for values in weights)
            )
        if row.model_type != LOGISTIC:
            for member_type, nodes in (
                read_for_version("model_nodes")
                .toArrow()
                .to_pandas()
                .groupby("member_type")
            ):
                members[member_type] = TreeMember(
                    member_type, nodes.drop(columns="member_type")
                )
        return _build_saved_model(row, members)


def _parse_baseline(row: Row) -> Baseline:
    return Baseline.from_document(json.loads(row.reference_json))


def _build_saved_model(row: Row, members: dict) -> SavedModel:
    predictor = Predictor(
        {
            member_type: members[member_type]
            for member_type in MEMBER_TYPES
            if member_type in members
        }
    )
    if not predictor.members or predictor.model_type != row.model_type:
        raise NoModelError(
            f"The saved {row.model_type} model {row.model_version} lacks its weights or nodes."
        )
    calibration = Calibration(row.calibration_a, row.calibration_b)
    cutoffs = RiskCutoffs(row.low_max, row.medium_max)
    return SavedModel(
        row.model_version, predictor, calibration, cutoffs, _parse_baseline(row)
    )


def get_registry(warehouse: Warehouse) -> ModelRegistry:
    """Return the registry of models published to a warehouse."""
    return ModelRegistry(Inputs(warehouse.spark, warehouse.root))


def get_background_table(warehouse: Warehouse, version: str) -> Table:
    """Open a published model's background dataset: the features of the sampled training rows used to explain it."""
    return warehouse.table(f"models/{version}/background")


def next_version(warehouse: Warehouse) -> str:
    """Return the current UTC time as a version, bumped if needed to sort after the serving version."""
    timestamps = [datetime.now(UTC).replace(tzinfo=None)]
    if serving_version := get_registry(warehouse).serving_version():
        timestamps.append(
            datetime.strptime(serving_version, VERSION_FORMAT) + timedelta(seconds=1)
        )
    return max(timestamps).strftime(VERSION_FORMAT)


def publish_model(
    warehouse: Warehouse, model: SavedModel, trained_at: datetime
) -> None:
    """Save a model without modifying others. The version row is written last, so an interrupted publish is safe."""
    spark = warehouse.spark
    members = model.predictor.members

    def write_partition(name: str, dfs: Sequence[DataFrame]) -> None:
        combined_df = create_local_df(spark, [], to_ddl(TABLES[name]))
        for df in dfs:
            combined_df = combined_df.unionByName(df.to(combined_df.schema))
        warehouse.table(name, part="model_version").replace_part(
            model.version, combined_df.hint("rebalance")
        )

    logistic = members.get(LOGISTIC, LogisticMember(0.0, ()))
    weights = create_local_df(
        spark,
        [(model.version, *weight) for weight in logistic.weights],
        to_ddl(TABLES["model_weights"]),
    )
    nodes = [
        spark.createDataFrame(
            pa.Table.from_pandas(
                member.nodes.assign(
                    model_version=model.version, member_type=member_type
                )
            )
        )
        for member_type, member in members.items()
        if member_type != LOGISTIC
    ]
    run_in_parallel(
        spark,
        [
            lambda: write_partition("model_weights", [weights]),
            lambda: write_partition("model_nodes", nodes),
        ],
    )

    baseline_json = json.dumps(model.baseline.to_document())
    metadata = (model.version, model.predictor.model_type, trained_at)
    version_row = (
        *metadata,
        logistic.intercept,
        *model.calibration,
        *model.cutoffs,
        baseline_json,
    )
    versions_table = warehouse.table("model_versions")
    versions_df = create_local_df(
        spark, [version_row], to_ddl(TABLES["model_versions"])
    )
    if versions_table.exists():
        versions_df = versions_df.unionByName(
            versions_table.read().where(f"model_version != {literal(model.version)}")
        )
    versions_table.replace(versions_df.hint("rebalance"))

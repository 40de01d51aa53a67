"""Shared access to the college's data for batch jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.bands import data_split, in_splits
from termwise.models.explain import Explainer, sample_background, build_explainer
from termwise.models.saved import SavedModel
from termwise.models.scoring import with_scores
from termwise.operators.constraints import (
    latest_enrollments,
    load_enrollments,
    load_students,
)
from termwise.operators.history import build_features
from termwise.operators.keys import KeyFilter, estimate_num_partitions
from termwise.schema import DEMOGRAPHICS, EXTRACT_TABLES, LABEL
from termwise.session import materialized
from termwise.sources.calendar import Calendar
from termwise.sources.inputs import Inputs, Source
from termwise.sources.registry import ModelRegistry, get_background_table


def labelled(df: DataFrame, *splits: str) -> DataFrame:
    """Return the labelled rows with a ``data_split`` column, filtered to ``splits`` if any are given."""
    filtered = df.filter(in_splits(*splits)) if splits else df
    return filtered.filter(f"{LABEL} IS NOT NULL").selectExpr(
        "*", f"{data_split()} AS data_split"
    )


class CampusData:
    """Lazily loaded tables, features and scores.

    Tables stored in a source warehouse are read directly. The rest are derived from the raw extract as part of the
    job's query plan, so a job computes only the columns it uses.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.models = ModelRegistry(self.inputs)

    @cached_property
    def calendar(self) -> Calendar:
        """The academic term calendar."""
        return Calendar.of(self.inputs.table("terms"))

    @cached_property
    def students(self) -> DataFrame:
        """One valid row per student."""
        input_df = self.inputs.table("students")
        return (
            input_df
            if self.inputs.is_stored("students")
            else load_students(
                input_df, self.calendar, estimate_num_partitions(input_df)
            )
        )

    @cached_property
    def enrollments(self) -> DataFrame:
        """One valid row per student and term."""
        return self.open_enrollments()(lambda df: df)

    def open_enrollments(self) -> Callable[[KeyFilter], DataFrame]:
        """Return a function that loads the current enrollments snapshot for the students matching a key filter."""
        input_df = self.inputs.table("enrollments")
        if self.inputs.is_stored("enrollments"):
            return lambda key_filter: key_filter(input_df)
        students, calendar = self.students, self.calendar
        return lambda key_filter: load_enrollments(
            key_filter(input_df), key_filter(students), calendar, self.tasks
        )

    @cached_property
    def tasks(self) -> int | None:
        """The partition count for shuffling all enrollments, or None if default parallelism suffices."""
        return estimate_num_partitions(self.inputs.table("enrollments"))

    @cached_property
    def features(self) -> DataFrame:
        """The feature table."""
        return (
            self.inputs.table("features")
            if self.inputs.has("features")
            else self.derive_features()
        )

    def derive_features(self) -> DataFrame:
        """Recompute the feature table, even if one is stored."""
        self.inputs.require(*EXTRACT_TABLES)
        input_df = self.inputs.table("enrollments")
        latest = (
            input_df
            if self.inputs.is_stored("enrollments")
            else latest_enrollments(input_df, self.calendar, self.tasks)
        )
        return build_features(
            self.calendar.with_order(latest), self.students, self.tasks
        )

    def signature(self) -> list[str]:
        """Return a fingerprint that changes when the source tables of :attr:`features` change."""
        return self.inputs.signature(
            *(["features"] if self.inputs.has("features") else EXTRACT_TABLES)
        )

    def hold_features(self) -> None:
        """Materialize derived features, dropping demographics, for jobs that scan them several times."""
        if not self.inputs.has("features"):
            self.features = materialized(self.features.drop(*DEMOGRAPHICS))

    @cached_property
    def serving(self) -> SavedModel:
        """The current serving model."""
        return self.models.newest()

    def labelled(self, *splits: str) -> DataFrame:
        """Return the labelled feature rows, filtered to ``splits`` if any are given."""
        return labelled(self.features, *splits)

    def cohort(self, *splits: str) -> DataFrame:
        """Return the :meth:`labelled` rows scored by the serving model."""
        return with_scores(self.labelled(*splits), self.serving)

    @property
    def is_current(self) -> str:
        """SQL predicate for feature rows eligible for outreach: in the latest term and not graduating."""
        return (
            f"term_order = {self.calendar.last.term_order} AND is_graduating_term = 0"
        )

    def explainer(self, model: SavedModel) -> Explainer:
        """Build the appropriate explainer for ``model``."""
        return build_explainer(model.predictor, lambda: self._background(model.version))

    def _background(self, version: str) -> DataFrame:
        """Load the background sample published with the model, or sample the training split if there is none."""
        candidate_tables = (
            get_background_table(warehouse, version)
            for warehouse in self.inputs.warehouses()
        )
        table = next((table for table in candidate_tables if table.exists()), None)
        return table.read() if table else sample_background(self.labelled("train"))

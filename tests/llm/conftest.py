"""Fixtures for testing the code paths that corpus operators use at scale."""

import re

import pytest

from termwise.llm import frames
from termwise.session import setting
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Treat every lookup table as too large for a broadcast join."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def runs_python(monkeypatch):
    """Return a predicate that detects Python execution in the plan of a DataFrame or any materialized intermediate."""
    plans = []
    original_materialized = frames.materialized
    monkeypatch.setattr(
        frames,
        "materialized",
        lambda df: plans.append(get_executed_plan(df)) or original_materialized(df),
    )
    return lambda result_df: bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            " ".join([*plans, get_executed_plan(result_df)]),
        )
    )

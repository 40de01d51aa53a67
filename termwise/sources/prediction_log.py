"""Append-only prediction log and the ledger tables used to deduplicate requests.

Retries can arrive at any time, so processed requests are tracked in tables rather than in unbounded streaming state.
"""

from pyspark.sql import DataFrame

from termwise.operators.payloads import to_log_rows
from termwise.operators.requests import OUTCOME_SCHEMA
from termwise.session import create_local_df
from termwise.sources.warehouse import (
    MicroBatch,
    Table,
    Warehouse,
    id_range_partition_expr,
)


def get_request_table(warehouse: Warehouse, name: str) -> Table:
    """Open a table partitioned by ``request_id`` range."""
    return warehouse.table(name, part=id_range_partition_expr("request_id"))


def filter_new_requests(ledger: Table, requests: DataFrame) -> DataFrame:
    """Return the requests that are not in the ledger, scanning only the partitions that cover their IDs."""
    if not ledger.exists():
        return requests
    return requests.join(ledger.read_around(requests), "request_id", "left_anti")


def append_predictions(
    log: Table, scored_df: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Append scored records with unique, increasing IDs. IDs may have gaps, so tasks need not coordinate."""
    if log.holds(batch):
        return
    first_id = log.notes().get("first_id", 1)
    if log.exists():
        # The max ID is in the latest append; the filter lets the scan skip older files using their statistics.
        (max_id,) = log.read().filter(f"id >= {first_id}").selectExpr("max(id)").first()
        first_id = first_id if max_id is None else max_id + 1
    log_df = to_log_rows(scored_df).selectExpr(
        f"{first_id} + monotonically_increasing_id() AS id", "*"
    )
    log.append(log_df, batch, notes={"first_id": first_id})


class RequestLog:
    """Logs each request to ``prediction_log`` once, deduplicating against the ``request_ledger`` shared by all jobs."""

    def __init__(self, warehouse: Warehouse):
        self.log = warehouse.table("prediction_log")
        self.ledger = get_request_table(warehouse, "request_ledger")

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests that no job has recorded yet."""
        if self.ledger.notes().get("log_edition", 0) != self.log.edition():
            self._catch_up()
        return filter_new_requests(self.ledger, requests)

    def record(
        self, scored_df: DataFrame, outcomes: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Append the scored records of new requests to the log, then append their outcomes to the ledger."""
        append_predictions(self.log, scored_df, batch)
        self._enter(outcomes, batch)

    def _enter(self, outcomes: DataFrame, batch: MicroBatch | None = None) -> None:
        self.ledger.append(
            outcomes,
            batch,
            {"log_edition": self.log.edition(), "log_id": self.log.notes()["first_id"]},
        )

    def _catch_up(self) -> None:
        """Backfill requests that an interrupted job wrote to the log but not to the ledger."""
        recent = self.log.read().filter(
            f"id >= {self.ledger.notes().get('log_id', 1)} AND request_id IS NOT NULL"
        )
        missing = filter_new_requests(
            self.ledger,
            recent.selectExpr("request_id", "'accepted' AS status").distinct(),
        )
        self._enter(
            create_local_df(self.log.spark, [], OUTCOME_SCHEMA).unionByName(
                missing, allowMissingColumns=True
            )
        )

"""The order staging table kept current while order headers stream in.

Each accepted header (no rule 8 finding; rule 9 repaired) competes for its
OrderID: a copy from a higher-ranked source beats a staged lower-ranked one
whenever it arrives, never the reverse.  That is the same ``first_by_source``
aggregate the batch load uses, run as a streaming aggregation: Spark's state
store holds the current winner of every OrderID, and after each micro-batch
the OrderIDs whose winner changed are upserted into a ``ChangeLog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starweave.operators.rules import order_header_flags
from starweave.plans.dimensions import STAGE_COLUMNS, stage_order_rows
from starweave.sources.tables import source_schema
from starweave.streaming.changelog import ChangeLog


def stage_changes_schema() -> T.StructType:
    """Columns of stage_orders as staged (ShipVia as text)."""
    declared = {f.name: f.dataType for f in source_schema("src_orders").fields}
    return T.StructType(
        [T.StructField(c, T.StringType() if c == "ShipVia" else declared[c]) for c in STAGE_COLUMNS]
    )


def staging_state(orders_stream: DataFrame, customers: DataFrame, shippers: DataFrame) -> DataFrame:
    """The staged winner of every OrderID seen so far, as a streaming aggregation."""
    return stage_order_rows(order_header_flags(orders_stream, customers, shippers)).select(*STAGE_COLUMNS)


def start_staging(spark: SparkSession, orders_stream: DataFrame, customers: DataFrame, shippers: DataFrame,
                  root: str, checkpoint: str, fail_after_batch: int | None = None) -> StreamingQuery:
    """Upsert the changed winners of each micro-batch into the staging change log at ``root``."""
    log = ChangeLog(spark, root, stage_changes_schema(), ["OrderID"])

    def upsert(changed: DataFrame, batch_id: int) -> None:
        log.write(batch_id, changed)
        if fail_after_batch is not None and batch_id == fail_after_batch:
            raise RuntimeError(f"stopped after batch {batch_id}")

    return (
        staging_state(orders_stream, customers, shippers).writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """stage_orders as the stream has built it so far."""
    return ChangeLog(spark, root, stage_changes_schema()).current(["OrderID"]).select(*STAGE_COLUMNS)

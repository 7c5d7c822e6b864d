"""When orders and their lines were entered, kept current as they stream in.

A line may come before its order, so neither waits for the other: each micro-batch adds
its order dates to one ``ChangeLog`` and its lines, already summed per order and entry
time, to another.  A report joins the two when it is read.  It is therefore the same for
any order of arrival, any batching and any number of restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.money import exact_sum, line_total
from starweave.plans.reports import source_order_dates
from starweave.sources.scratch import splittable
from starweave.sources.tables import source_schema
from starweave.streaming.changelog import ChangeLog
from starweave.streaming.facts import order_and_line_events

_ORDER = source_schema("src_orders")
ORDER_ENTRIES = T.StructType([_ORDER[c] for c in ("source_db", "OrderID", "row_id", "OrderDate", "EnteredAt")])
LINE_ENTRIES = T.StructType([_ORDER[c] for c in ("source_db", "OrderID", "EnteredAt")]).add("lines", "long").add(
    "line_value", T.DecimalType(38, 8))


def order_entries(spark: SparkSession, root: str) -> ChangeLog:
    """Order headers' dates, one row per header seen."""
    return ChangeLog(spark, f"{root}/orders", ORDER_ENTRIES)


def line_entries(spark: SparkSession, root: str) -> ChangeLog:
    """Lines seen, summed per micro-batch, order and entry time."""
    return ChangeLog(spark, f"{root}/lines", LINE_ENTRIES)


def start_order_entries(spark: SparkSession, orders_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Record the dates of streamed orders.

    Each micro-batch is written in order of entry, so a reader of a span of time skips
    the files outside it.
    """
    log = order_entries(spark, root)
    return orders_stream.writeStream.foreachBatch(
        lambda orders, batch_id: log.write(batch_id, orders.orderBy("EnteredAt"))
    ).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_arrivals(spark: SparkSession, orders_stream: DataFrame, lines_stream: DataFrame, entries: DataFrame, root: str,
                   checkpoint: str, fail_after_batch: int | None = None) -> StreamingQuery:
    """Record streamed orders and lines; ``entries`` gives each line's ``EnteredAt`` by source_db and row_id.

    ``fail_after_batch`` makes the query fail once that batch is written but before it is
    marked done (to rehearse restarts).
    """
    orders_log, lines_log = order_entries(spark, root), line_entries(spark, root)
    entered = entries.groupBy("source_db", "row_id").agg(F.min("EnteredAt").alias("EnteredAt"))

    def record(events: DataFrame, batch_id: int) -> None:
        orders_log.write(batch_id, events.where("header is not null").select("header.*"))
        lines = events.where("line is not null").select("line.*").join(entered, ["source_db", "row_id"], "left")
        lines_log.write(batch_id, lines.groupBy("source_db", "OrderID", "EnteredAt").agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum(line_total("Quantity", "UnitPrice", "Discount")).alias("line_value")))
        if batch_id == fail_after_batch:
            raise RuntimeError(f"stopped after batch {batch_id}")

    return order_and_line_events(orders_stream, lines_stream).writeStream.foreachBatch(record).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def whole_days(start: str, end: str) -> Column:
    """24-hour days from one time to another, rounded down (negative if ``end`` is earlier)."""
    return F.expr(f"""CAST(extract(DAY FROM {end} - {start}) AS INT) - CASE WHEN {end} - {start} <
        make_dt_interval(CAST(extract(DAY FROM {end} - {start}) AS INT)) THEN 1 ELSE 0 END""")


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per source, day of entry and days since the order's date, with their value.

    ``entry_date`` and ``delay_days`` are null where a time is missing.  Every line seen
    counts once.
    """
    orders = source_order_dates(order_entries(spark, root).rows()).select("source_db", "OrderID", "OrderDate")
    lines = line_entries(spark, root).rows().join(splittable(orders), ["source_db", "OrderID"], "left")
    return lines.groupBy("source_db", F.to_date("EnteredAt").alias("entry_date"),
                         whole_days("OrderDate", "EnteredAt").alias("delay_days")).agg(
        F.sum("lines").alias("lines"), exact_sum("line_value").alias("line_value"))

"""Data-quality findings kept current while order headers and lines stream in.

Line rules (2, 3 and 7) depend only on the line and the fixed product table,
so each line's findings are final on arrival: the stream is a stateless
projection appended to a Parquet log by Spark's file sink, whose commit log
makes every micro-batch land exactly once across stops and restarts.

Order rules 8, 9 and 11 are also final on arrival.  Rule 10 compares an
order's freight with the total of its lines, which can arrive before or after
the header and in any number of batches.  A streaming aggregation keyed by
(source_db, OrderID) keeps the running line total and the order's header
copies in Spark's state store; after each micro-batch the changed orders'
current findings go to a ``ChangeLog``, whose latest row per order row is the
answer.  A rule 10 finding can therefore appear and later disappear as more
lines arrive, and is final once both streams are exhausted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.money import LINE_TOTAL_TYPE, exact_sum, line_total
from starweave.operators.rules import (
    RULES,
    findings_from_flags,
    flag,
    freight_over_total,
    line_flags,
    order_header_flags,
)
from starweave.streaming.changelog import ChangeLog

ORDER_STREAM_RULES = (8, 9, 10, 11)

ORDER_FINDING_CHANGES = T.StructType(
    [
        T.StructField("source_db", T.StringType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("rules", T.ArrayType(T.IntegerType())),
    ]
)


def line_findings(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Findings of rules 2, 3 and 7 for a (streaming or static) DataFrame of order lines."""
    return findings_from_flags(line_flags(lines, products), "order_details")


def start_line_findings(lines_stream: DataFrame, products: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append the line findings of ``lines_stream`` to the Parquet log at ``log_path``."""
    writer = (
        line_findings(lines_stream, products).writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_line_findings(spark: SparkSession, log_path: str) -> DataFrame:
    """The appended line findings (only files the sink committed)."""
    return spark.read.parquet(log_path)


def order_rule_state(orders_stream: DataFrame, lines_stream: DataFrame, customers: DataFrame,
                     shippers: DataFrame) -> DataFrame:
    """Per (source_db, OrderID): the header copies with their rule 8, 9 and 11 flags, and the
    exact total of the lines seen so far.  Line values are summed by a partial aggregate, so an
    order with very many lines keeps one running total, not its lines."""
    copy = F.struct(
        F.col("row_id"), F.col("Freight"), F.col(flag(8)).alias("r8"), F.col(flag(9)).alias("r9"),
        F.col(flag(11)).alias("r11"),
    )
    headers = order_header_flags(orders_stream, customers, shippers).select(
        "source_db", "OrderID", copy.alias("copy"), F.lit(None).cast(LINE_TOTAL_TYPE).alias("line_value")
    )
    copy_type = headers.schema["copy"].dataType
    lines = lines_stream.select(
        "source_db", "OrderID", F.lit(None).cast(copy_type).alias("copy"),
        line_total("Quantity", "UnitPrice", "Discount").alias("line_value"),
    )
    return headers.unionByName(lines).groupBy("source_db", "OrderID").agg(
        F.collect_set("copy").alias("copies"), exact_sum("line_value").alias("lines_total")
    )


def order_finding_changes(changed_orders: DataFrame) -> DataFrame:
    """The current rule list of every header copy of the changed orders."""
    c = F.col("c")
    fired = F.array_compact(
        F.array(
            F.when(c["r8"], F.lit(8)),
            F.when(c["r9"], F.lit(9)),
            F.when(freight_over_total(c["Freight"], F.col("lines_total")), F.lit(10)),
            F.when(c["r11"], F.lit(11)),
        )
    )
    return changed_orders.select("source_db", F.explode("copies").alias("c"), "lines_total").select(
        "source_db", c["row_id"].alias("row_id"), fired.cast("array<int>").alias("rules")
    )


def start_order_findings(spark: SparkSession, orders_stream: DataFrame, lines_stream: DataFrame,
                         customers: DataFrame, shippers: DataFrame, root: str, checkpoint: str,
                         fail_after_batch: int | None = None) -> StreamingQuery:
    """Keep the order findings under ``root`` current; ``fail_after_batch`` makes the query fail
    once that batch's changes are written but before it is marked done (to rehearse restarts)."""
    log = ChangeLog(spark, root, ORDER_FINDING_CHANGES, ["source_db", "row_id"])

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        log.write(batch_id, order_finding_changes(changed))
        if fail_after_batch is not None and batch_id == fail_after_batch:
            raise RuntimeError(f"stopped after batch {batch_id}")

    state = order_rule_state(orders_stream, lines_stream, customers, shippers)
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_order_findings(spark: SparkSession, root: str) -> DataFrame:
    """The current order findings: one row per header row and rule that fires."""
    current = ChangeLog(spark, root, ORDER_FINDING_CHANGES).current(["source_db", "row_id"])
    out = current.select("source_db", F.lit("orders").alias("table_name"), "row_id",
                         F.explode("rules").alias("rule_no"))
    action = None
    for n in ORDER_STREAM_RULES:
        a = F.lit(RULES[n].action)
        action = F.when(F.col("rule_no") == n, a) if action is None else action.when(F.col("rule_no") == n, a)
    return out.withColumn("action", action)

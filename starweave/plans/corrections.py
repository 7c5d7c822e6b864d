"""A data steward's corrections of source values, kept apart from the sources.

A correction names a row and a column and gives the new value as text: ``source_db``, ``table_name``
(as in the findings log), ``row_id``, ``column_name``, ``new_value``.  Corrections are saved beside the
warehouse.  They are merged into its tables at once, and ``corrected`` applies them to the sources of later loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.declared import CHECKED, FIELDS
from starweave.plans.merge import merge_rows
from starweave.plans.publish import WarehouseStore
from starweave.sources.scratch import removed_afterwards, splittable
from starweave.sources.tables import Sources

ROW = ["source_db", "row_id"]


def corrected(sources: Sources, corrections: DataFrame) -> Sources:
    """The sources with their corrected values.  Of repeated corrections of one value the largest text counts."""
    # A row per table and column, however many corrections there are.
    columns = corrections.select("table_name", "column_name").distinct().collect()
    tables = {}
    for table in {c["table_name"] for c in columns}:
        df = getattr(sources, FIELDS[table])
        names = sorted(c["column_name"] for c in columns if c["table_name"] == table)
        value = F.struct(F.lit(True).alias("given"), "new_value")
        values = corrections.where(F.col("table_name") == table).groupBy(*ROW).agg(
            *[F.max(F.when(F.col("column_name") == c, value)).alias(f"_new_{c}") for c in names])
        new = {c: F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.new_value").cast(df.schema[c].dataType)).otherwise(F.col(c))
               for c in names}
        tables[FIELDS[table]] = df.join(splittable(values), ROW, "left").withColumns(new).select(df.columns)
    digest = corrections.agg(F.sum(F.xxhash64(*corrections.columns).cast("decimal(38,0)"))).head()[0]
    return sources.replace(**tables, files=sources.files or sources, scope=f"{sources.scope} corrected {digest}".strip())


def merge_corrections(spark: SparkSession, sources: Sources, corrections: DataFrame, root: str) -> dict[str, DataFrame]:
    """Save corrections beside the published warehouse and merge what they change into its tables.

    ``sources`` are the rows that the latest version was loaded from.
    """
    saved = WarehouseStore(spark, f"{root}/corrections").publish({"corrections": corrections})["corrections"]
    now, changed = corrected(sources, saved), {}
    for table, name in FIELDS.items():
        before, after = getattr(sources, name), getattr(now, name)
        rows = saved.where(F.col("table_name") == table).select(*ROW).distinct()
        both = [df.join(rows, ROW, "left_semi").select(before.columns) for df in (before, after)]
        changed[name] = both[0].unionByName(both[1]) if table in CHECKED else before.limit(0)
    store = WarehouseStore(spark, root)
    with removed_afterwards(spark):
        return merge_rows(spark, now, Sources(**changed), root, store.published_version())


def saved_corrections(spark: SparkSession, root: str) -> DataFrame | None:
    """The corrections that were last merged into a warehouse, for its next load."""
    return WarehouseStore(spark, f"{root}/corrections").read_published_table("corrections")


def regained_lines(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Lines that are in the fact only after a merge, with the reason why they were not in it before."""
    key = ["source_db", "line_row_id"]
    reasons = before["line_dispositions"].select(
        "source_db", F.col("row_id").alias("line_row_id"), "ProductID", F.col("disposition").alias("reason"))
    return after["fact_orders"].join(before["fact_orders"], key, "left_anti").join(reasons, key).select(
        *key, "OrderID", "ProductID", "reason", "Quantity", "TotalPrice")

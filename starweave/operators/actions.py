"""What the loads do with findings: reject, repair or admit rows.

Every action reads rule flags already attached to the rows (see
``operators.rules``), so it is a projection or a filter, plus one aggregate
and join for the order cascade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.scratch import splittable
from starweave.functions.text import country_alias_target, full_upper
from starweave.operators.rules import FALLBACK_CARRIER, flag


def accepted_products(flagged_products: DataFrame) -> DataFrame:
    """Products with no reject under rule 1 or rule 6."""
    return flagged_products.where(~(F.col(flag(1)) | F.col(flag(6))))


def accepted_orders(flagged_orders: DataFrame) -> DataFrame:
    """Orders with no reject under rule 8; fix and allow findings never readmit them."""
    return flagged_orders.where(~F.col(flag(8)))


def orders_with_override(flagged_orders: DataFrame) -> DataFrame:
    """The original override policy: keep an order unless rule 8 fired, but readmit it
    when it also has a rule 9, 10 or 11 finding.  ``readmitted`` marks the latter."""
    override = F.col(flag(9)) | F.col(flag(10)) | F.col(flag(11))
    return flagged_orders.where(~F.col(flag(8)) | override).withColumn("readmitted", F.col(flag(8)) & override)


def with_order_cascade(flagged_lines: DataFrame, deciding: DataFrame | None = None) -> DataFrame:
    """Add ``order_bad``: some line of the same (source_db, OrderID) has a rule 2 or 7 finding.

    The bad orders are reduced to distinct keys first (partial aggregation
    before the shuffle), then joined back; a very large order is split by the
    planner's skew handling rather than landing in one task.  ``deciding`` may give the same
    lines with flags that cost less to compute.
    """
    bad = (
        (flagged_lines if deciding is None else deciding).where(F.col(flag(2)) | F.col(flag(7)))
        .select(F.col("source_db").alias("_b_src"), F.col("OrderID").alias("_b_id"))
        .dropDuplicates()
        .withColumn("order_bad", F.lit(True))
    )
    out = flagged_lines.join(
        splittable(bad), (F.col("source_db") == F.col("_b_src")) & (F.col("OrderID") == F.col("_b_id")), "left"
    )
    return out.drop("_b_src", "_b_id").withColumn("order_bad", F.coalesce(F.col("order_bad"), F.lit(False)))


def cascade_reject(flagged_lines: DataFrame) -> DataFrame:
    """Lines that survive their own rejects and their order's cascade.

    A line is dropped when it has its own rule 2 or 7 finding, or when another
    line of its order has one and it carries no rule 3 finding.  ``exempted``
    marks lines kept only because rule 3 exempts them from the cascade.
    """
    df = with_order_cascade(flagged_lines)
    own = F.col(flag(2)) | F.col(flag(7))
    return df.where(~own & (~F.col("order_bad") | F.col(flag(3)))).withColumn(
        "exempted", F.col("order_bad") & F.col(flag(3))
    )


def standardize_country(flagged_parties: DataFrame, out_col: str = "Country") -> DataFrame:
    """Rewrite the Country of rows flagged by rule 4 to USA or UK.

    Only flagged rows change, and only when the value is one of the aliases;
    a flagged value outside the alias lists stays as it is.
    """
    target = country_alias_target("Country")
    return flagged_parties.withColumn(
        out_col, F.when(F.col(flag(4)) & target.isNotNull(), target).otherwise(F.col("Country"))
    )


def ship_via_text(flagged_orders: DataFrame) -> DataFrame:
    """ShipVia as text: the shipper id's digits, or the fallback carrier when rule 9 fired."""
    return flagged_orders.withColumn(
        "ShipVia",
        F.when(F.col(flag(9)), F.lit(FALLBACK_CARRIER)).otherwise(F.col("ShipVia").cast("string")),
    )


def flagged_value_fixes(flagged_orders: DataFrame, flagged_products: DataFrame) -> DataFrame:
    """One row per value the rule 9 and rule 12 repairs change (or would write)."""
    o = flagged_orders.where(F.col(flag(9))).select(
        F.lit("orders").alias("table_name"),
        "row_id",
        F.lit("ShipVia").alias("column_name"),
        F.col("ShipVia").cast("string").alias("old_value"),
        F.lit(FALLBACK_CARRIER).alias("new_value"),
    )
    p = flagged_products.where(F.col(flag(12))).select(
        F.lit("products").alias("table_name"),
        "row_id",
        F.lit("ProductName").alias("column_name"),
        F.col("ProductName").alias("old_value"),
        full_upper("ProductName").alias("new_value"),
    )
    return o.unionByName(p)

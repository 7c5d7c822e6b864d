"""The order-line fact load and the explanation of lines that do not reach it.

One plan serves both: every source line gets its keys resolved and exactly
one disposition, and the fact is the lines whose disposition is ``loaded``.

Join order is chosen for scale.  The order-level lookups (customer key,
carrier, date keys) are resolved on the staged headers, which are several
times smaller than the lines, so the lines meet them in a single join on
(source_db, OrderID); that join shares its partitioning with the cascade's
join on the same keys.  Product and supplier keys come with the rule 7 check
in a single join on (source_db, ProductID).  Dates are keys computed from the
date itself, so the calendar is never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.scratch import splittable
from starweave.functions.dates import date_key
from starweave.functions.money import discount4, line_total
from starweave.functions.text import code_key
from starweave.operators.actions import with_order_cascade
from starweave.operators.rules import FALLBACK_CARRIER, flag, line_row_flags

FACT_COLUMNS = ["source_db", "line_row_id", "ProductKey", "CustomerKey", "SupplierKey", "OrderDateKey",
                "RequiredDateKey", "ShippedDateKey", "OrderID", "UnitPrice", "Quantity", "Discount", "TotalPrice",
                "ShipperCompany", "ShipperPhone"]

# What a load publishes about every source line; the fact is computed from it.
LINE_COLUMNS = ["source_db", "row_id", "OrderID", "ProductID", "disposition", "ProductKey", "CustomerKey", "SupplierKey",
                "OrderDateKey", "RequiredDateKey", "ShippedDateKey", "UnitPrice", "Quantity", "Discount",
                "ShipperCompany", "ShipperPhone"]

DISPOSITIONS = ("line_rejected", "order_cascade", "order_not_staged", "no_customer", "no_product", "no_supplier",
                "loaded")


def product_lookup(products: DataFrame, dim_products: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Per (source_db, ProductID) of the source products: its SupplierID and the product and
    supplier surrogate keys (NULL when the dimension has no row).  A product repeated within
    one source is represented by its row with the smallest row_id."""
    src = products.where(F.col("ProductID").isNotNull()).groupBy("source_db", "ProductID").agg(
        F.min_by(F.col("SupplierID"), F.col("row_id")).alias("SupplierID")
    )
    out = src.join(dim_products.select("ProductID", "ProductKey"), "ProductID", "left")
    out = out.join(dim_suppliers.select("SupplierID", "SupplierKey"), "SupplierID", "left")
    return out.select("source_db", "ProductID", "SupplierID", "ProductKey", "SupplierKey")


def attach_product_lookup(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines with their source product's keys and ``in_source`` (the product exists in the
    line's own source)."""
    right = lookup.select(
        F.col("source_db").alias("_p_src"), F.col("ProductID").alias("_p_id"),
        "SupplierID", "ProductKey", "SupplierKey", F.lit(True).alias("in_source"),
    )
    out = lines.join(right, (F.col("source_db") == F.col("_p_src")) & (F.col("ProductID") == F.col("_p_id")), "left")
    return out.drop("_p_src", "_p_id").withColumn("in_source", F.coalesce(F.col("in_source"), F.lit(False)))


def rule_flags_for_lines(looked_up_lines: DataFrame) -> DataFrame:
    """Rules 2, 3 and 7 on lines that already carry ``in_source``."""
    return line_row_flags(looked_up_lines).withColumn(flag(7), F.col("ProductID").isNull() | ~F.col("in_source"))


def customer_lookup(dim_customers: DataFrame) -> DataFrame:
    """CustomerKey per customer code compared without case and trailing blanks.  When two
    codes fold together, the smallest code's key is used."""
    return dim_customers.groupBy(code_key("CustomerID").alias("_cust_code")).agg(
        F.min_by(F.col("CustomerKey"), F.col("CustomerID")).alias("CustomerKey")
    )


def shippers_by_source(shippers: DataFrame) -> DataFrame:
    """One carrier row per (source_db, ShipperID), the smallest row_id winning a repeat."""
    picked = shippers.groupBy("source_db", "ShipperID").agg(
        F.min_by(F.struct("CompanyName", "Phone"), F.col("row_id")).alias("_s")
    )
    return picked.select("source_db", "ShipperID", "_s.CompanyName", "_s.Phone")


def resolve_staging(stage_rows: DataFrame, dim_customers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Staged headers with customer key, carrier and the three date keys resolved."""
    cust = splittable(customer_lookup(dim_customers))  # one customer may place a large share of all orders
    df = stage_rows.join(cust, code_key("CustomerID") == F.col("_cust_code"), "left").drop("_cust_code")
    ships = shippers_by_source(shippers).select(
        F.col("source_db").alias("_s_src"), F.col("ShipperID").alias("_s_id"),
        F.col("CompanyName").alias("_s_name"), F.col("Phone").alias("_s_phone"),
    )
    df = df.join(
        F.broadcast(ships), (F.col("source_db") == F.col("_s_src")) & (F.col("ship_via_id") == F.col("_s_id")), "left"
    )
    r9 = F.col(flag(9))
    return df.select(
        "source_db", "OrderID", "CustomerID", "CustomerKey", "EmployeeID", "OrderDate", "ShippedDate", "Freight",
        "ShipVia",
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("RequiredDate").alias("RequiredDateKey"),
        date_key("ShippedDate").alias("ShippedDateKey"),
        F.when(r9, F.lit(FALLBACK_CARRIER)).otherwise(F.col("_s_name")).alias("ShipperCompany"),
        F.when(r9, F.lit(None).cast("string")).otherwise(F.col("_s_phone")).alias("ShipperPhone"),
    )


def resolve_lines(flagged_lines: DataFrame, resolved_staging: DataFrame, deciding: DataFrame | None = None) -> DataFrame:
    """Every source line with its keys and its disposition (the first reason that holds).

    ``deciding`` is passed on to ``with_order_cascade``.
    """
    df = with_order_cascade(flagged_lines, deciding)
    staged = resolved_staging.select(
        F.col("source_db").alias("_o_src"), F.col("OrderID").alias("_o_id"),
        "CustomerKey", "OrderDateKey", "RequiredDateKey", "ShippedDateKey", "ShipperCompany", "ShipperPhone",
        F.lit(True).alias("_staged"),
    )
    df = df.join(staged, (F.col("source_db") == F.col("_o_src")) & (F.col("OrderID") == F.col("_o_id")), "left")
    disposition = (
        F.when(F.col(flag(2)) | F.col(flag(7)), F.lit("line_rejected"))
        .when(F.col("order_bad") & ~F.col(flag(3)), F.lit("order_cascade"))
        .when(F.col("_staged").isNull(), F.lit("order_not_staged"))
        .when(F.col("CustomerKey").isNull(), F.lit("no_customer"))
        .when(F.col("ProductKey").isNull() | ~F.col("in_source"), F.lit("no_product"))
        .when(F.col("SupplierKey").isNull(), F.lit("no_supplier"))
        .otherwise(F.lit("loaded"))
    )
    return df.withColumn("disposition", disposition).drop("_o_src", "_o_id", "_staged")


def fact_rows(resolved_lines: DataFrame) -> DataFrame:
    """The fact: one row per loaded line."""
    return resolved_lines.where(F.col("disposition") == "loaded").select(
        "source_db",
        F.col("row_id").alias("line_row_id"),
        "ProductKey", "CustomerKey", "SupplierKey", "OrderDateKey", "RequiredDateKey", "ShippedDateKey",
        "OrderID", "UnitPrice", "Quantity",
        discount4("Discount").alias("Discount"),
        line_total("Quantity", "UnitPrice", "Discount").alias("TotalPrice"),
        "ShipperCompany", "ShipperPhone",
    )


def line_dispositions(resolved_lines: DataFrame) -> DataFrame:
    """One row per source line: source_db, row_id, OrderID, ProductID, disposition."""
    return resolved_lines.select("source_db", "row_id", "OrderID", "ProductID", "disposition")

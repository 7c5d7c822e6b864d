"""Business reports over the loaded warehouse.

Reports aggregate the fact before joining dimensions wherever the grouping
allows it: the fact is reduced to one row per (dimension key, date key)
first, so the dimension joins see far fewer rows than the fact holds.  The
calendar is small and bounded, so it is broadcast; other dimensions are left
to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.money import SUM_TYPE, exact_sum
from starweave.plans.warehouse import Warehouse


def _calendar(wh: Warehouse, *cols: str) -> DataFrame:
    return F.broadcast(wh.dim_time.select(F.col("TimeKey").alias("OrderDateKey"), *cols))


def revenue_by_category_year(wh: Warehouse) -> DataFrame:
    """Net revenue and fact rows per product category and order year (9999 for unknown dates)."""
    pre = wh.fact_orders.groupBy("ProductKey", "OrderDateKey").agg(
        F.sum("TotalPrice").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    df = pre.join(wh.dim_products.select("ProductKey", "CategoryName"), "ProductKey").join(
        _calendar(wh, "Year"), "OrderDateKey"
    )
    return df.groupBy("CategoryName", F.col("Year").alias("order_year")).agg(
        exact_sum("_rev").alias("revenue"), F.sum("_n").cast("long").alias("line_count")
    )


def revenue_by_country_quarter(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders per customer country, year and quarter."""
    pre = wh.fact_orders.groupBy("CustomerKey", "OrderDateKey", "OrderID").agg(F.sum("TotalPrice").alias("_rev"))
    df = pre.join(wh.dim_customers.select("CustomerKey", "Country"), "CustomerKey").join(
        _calendar(wh, "Year", "QuarterOfYear"), "OrderDateKey"
    )
    return df.groupBy(
        "Country", F.col("Year").alias("order_year"), F.col("QuarterOfYear").alias("quarter")
    ).agg(exact_sum("_rev").alias("revenue"), F.countDistinct("OrderID").alias("orders"))


def top_products_by_revenue(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue in each calendar year, ties kept.

    Lines get their year before the first sum, so that only one row per product and
    year is shuffled.  The rank filter lets Spark keep only each task's top rows per year before
    the shuffle, so a year never gathers all its products in one task.
    """
    dated = wh.fact_orders.where(F.col("OrderDateKey") != -1).join(_calendar(wh, "Year"), "OrderDateKey")
    per_year = dated.groupBy("Year", "ProductKey").agg(exact_sum("TotalPrice").alias("revenue"))
    ranked = per_year.withColumn("rank", F.rank().over(Window.partitionBy("Year").orderBy(F.col("revenue").desc())))
    top = ranked.where(F.col("rank") <= k)
    return top.join(wh.dim_products.select("ProductKey", "ProductID", "ProductName"), "ProductKey").select(
        F.col("Year").alias("order_year"), "ProductID", "ProductName", "revenue", F.col("rank").cast("int")
    )


def supplier_revenue_share(wh: Warehouse) -> DataFrame:
    """Each supplier's revenue and its share of all loaded revenue."""
    per = wh.fact_orders.groupBy("SupplierKey").agg(exact_sum("TotalPrice").alias("revenue"))
    total = wh.fact_orders.agg(F.sum("TotalPrice").cast("double")).scalar()
    return per.join(wh.dim_suppliers.select("SupplierKey", "SupplierID", "CompanyName"), "SupplierKey").select(
        "SupplierID", "CompanyName", "revenue", (F.col("revenue").cast("double") / total).alias("share")
    )


def shipper_on_time_rate(wh: Warehouse) -> DataFrame:
    """Per carrier of the staged orders: orders, shipped, shipped by the required date, and the rate."""
    s = wh.resolved_staging.join(
        wh.stage_rows.select("source_db", "OrderID", "RequiredDate"), ["source_db", "OrderID"]
    )
    shipped = F.col("ShippedDate").isNotNull()
    on_time = shipped & (F.to_date("ShippedDate") <= F.to_date("RequiredDate"))
    out = s.groupBy(F.col("ShipperCompany").alias("carrier")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(shipped).alias("shipped"),
        F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time"),
    )
    return out.withColumn(
        "on_time_rate", F.when(F.col("shipped") > 0, F.col("on_time") / F.col("shipped")).cast("double")
    )


def _fact_per_order(wh: Warehouse) -> DataFrame:
    return wh.fact_orders.groupBy("source_db", "OrderID", "ShipperCompany").agg(F.sum("TotalPrice").alias("goods"))


def freight_ratio_by_shipper(wh: Warehouse) -> DataFrame:
    """Freight paid against the value of the goods carried, per fact carrier."""
    per_order = _fact_per_order(wh).join(wh.stage_rows.select("source_db", "OrderID", "Freight"),
                                          ["source_db", "OrderID"])
    out = per_order.groupBy("ShipperCompany").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Freight").cast("decimal(38,4)").alias("freight"),
        exact_sum("goods").alias("goods"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("goods") != 0, F.col("freight").cast("double") / F.col("goods").cast("double"))
    )


def customer_order_history(wh: Warehouse) -> DataFrame:
    """Per loaded customer: first and last order date, distinct orders and revenue."""
    pre = wh.fact_orders.groupBy("CustomerKey", "OrderDateKey", "OrderID").agg(F.sum("TotalPrice").alias("_rev"))
    df = pre.join(wh.dim_customers.select("CustomerKey", "CustomerID"), "CustomerKey").join(
        _calendar(wh, "Date"), "OrderDateKey"
    )
    known = F.when(F.col("OrderDateKey") != -1, F.col("Date"))
    return df.groupBy("CustomerID").agg(
        F.min(known).alias("first_order"),
        F.max(known).alias("last_order"),
        F.countDistinct("OrderID").alias("orders"),
        exact_sum("_rev").alias("revenue"),
    )


def employee_sales_ranking(wh: Warehouse) -> DataFrame:
    """Employees ranked by the loaded revenue of the orders they took (NULL is a group).

    The ranking window runs over one row per employee, after aggregation.
    """
    per_order = wh.fact_orders.groupBy("OrderID").agg(F.sum("TotalPrice").alias("_rev"))
    emp = wh.stage_rows.select("OrderID", "EmployeeID")
    per = per_order.join(emp, "OrderID").groupBy("EmployeeID").agg(
        F.countDistinct("OrderID").alias("orders"), exact_sum("_rev").alias("revenue")
    )
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))


def open_order_backlog(wh: Warehouse) -> DataFrame:
    """Unshipped staged orders per ShipVia code, with their loaded value and oldest order date."""
    open_orders = wh.stage_rows.where(F.col("ShippedDate").isNull()).select(
        "source_db", "OrderID", "ShipVia", "OrderDate"
    )
    value = wh.fact_orders.groupBy("source_db", "OrderID").agg(F.sum("TotalPrice").alias("_v"))
    df = open_orders.join(value, ["source_db", "OrderID"], "left")
    return df.groupBy("ShipVia").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast(SUM_TYPE).alias("open_value"),
        F.min("OrderDate").alias("oldest_order"),
    )


def source_order_dates(orders: DataFrame) -> DataFrame:
    """OrderDate and EnteredAt per (source_db, OrderID); a repeated order uses its smallest row_id."""
    return orders.groupBy("source_db", "OrderID").agg(
        F.min_by(F.struct("OrderDate", "EnteredAt"), F.col("row_id")).alias("_o")
    ).select("source_db", "OrderID", "_o.OrderDate", "_o.EnteredAt")


def daily_revenue_late_cutoff(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Daily revenue by order date counting orders entered within 30 days of their order date;
    later entries are counted apart.

    Lines are summed per order before they meet the order dates.
    """
    per_order = wh.fact_orders.groupBy("source_db", "OrderID").agg(
        F.sum("TotalPrice").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    df = per_order.join(source_order_dates(orders), ["source_db", "OrderID"], "left")
    late = F.col("EnteredAt") > F.col("OrderDate") + F.expr("INTERVAL '30' DAY")
    late = F.coalesce(late, F.lit(False))
    return df.groupBy(F.to_date("OrderDate").alias("order_date")).agg(
        F.coalesce(F.sum(F.when(~late, F.col("_rev"))), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        F.coalesce(F.sum(F.when(~late, F.col("_n"))), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("long").alias("late_lines"),
    )


def line_loss_by_month(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Source lines per order month and disposition."""
    months = source_order_dates(orders).select(
        "source_db", "OrderID", F.date_format("OrderDate", "yyyy-MM").alias("order_month")
    )
    df = wh.dispositions.join(months, ["source_db", "OrderID"], "left")
    return df.groupBy("order_month", "disposition").agg(F.count(F.lit(1)).alias("lines"))

"""Reconciliation, audits and constraint checks.

These answer "did the load do what the rules say?": row counts beside their
sources, rule predicates re-run on the loaded tables, flagged keys traced into
the warehouse, dimension values with no source, repaired values, and primary
key, foreign key and not-null checks.  All of them are aggregates or
semi/anti joins; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.text import country_alias_target, trimmed_length
from starweave.operators.keys import check_not_null, check_primary_key
from starweave.operators.rules import flag
from starweave.plans.warehouse import Warehouse
from starweave.sources.scratch import save_and_reload
from starweave.sources.tables import Sources, declared_lengths, ENTITY_OF_TABLE, SOURCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(df: DataFrame, predicate, labels: dict[str, str], source_cols: tuple[str, str], target_col: str | None,
            is_target: bool) -> DataFrame:
    """Per-source (or target) counts of rows meeting ``predicate``, in the long form used by
    ``_pair_counts``: label columns plus three count columns, zero where they do not apply."""
    c = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    east, west = source_cols
    if is_target:
        aggs = [F.lit(0).cast("long").alias(east), F.lit(0).cast("long").alias(west),
                F.count_if(c).alias(target_col)]
    else:
        aggs = [F.count_if(c & (F.col("source_db") == "oe_east")).alias(east),
                F.count_if(c & (F.col("source_db") == "oe_west")).alias(west),
                F.lit(0).cast("long").alias(target_col)]
    return df.agg(*aggs).select(*[F.lit(v).alias(k) for k, v in labels.items()], east, west, target_col)


def _pair_counts(pieces: list[DataFrame], label_cols: list[str], count_cols: list[str]) -> DataFrame:
    """Sum the long-form pieces into one row per label (a union and a group-by, no joins)."""
    return _union(pieces).groupBy(*label_cols).agg(*[F.sum(c).cast("long").alias(c) for c in count_cols])


def reconcile_counts(sources: Sources, wh: Warehouse) -> DataFrame:
    """Source row counts per database beside the row count of the table each one feeds."""
    pairs = [
        ("customers", sources.customers, "dim_customers", wh.dim_customers),
        ("suppliers", sources.suppliers, "dim_suppliers", wh.dim_suppliers),
        ("products", sources.products, "dim_products", wh.dim_products),
        ("orders", sources.orders, "stage_orders", wh.stage_rows),
        ("order_details", sources.lines, "fact_orders", wh.fact_orders),
    ]
    cols = ("rows_oe_east", "rows_oe_west")
    pieces = []
    for src_name, src, tgt_name, tgt in pairs:
        labels = {"source_table": src_name, "target_table": tgt_name}
        pieces.append(_counts(src, None, labels, cols, "target_rows", False))
        pieces.append(_counts(tgt, None, labels, cols, "target_rows", True))
    return _pair_counts(pieces, ["source_table", "target_table"], [*cols, "target_rows"])


def audit_before_after(sources: Sources, wh: Warehouse) -> DataFrame:
    """Rows breaking rules 1 to 4 in each source and in the warehouse table each one feeds."""
    price = F.col("UnitPrice").isNull() | (F.col("UnitPrice") < 0)
    qty = F.col("Quantity").isNull() | (F.col("Quantity") <= 0)
    disc = (F.col("Discount").cast("double") > 0.5) & (F.col("UnitPrice") > 300)
    alias = country_alias_target("Country").isNotNull()
    specs = [
        (1, "dim_products", sources.products, price, wh.dim_products),
        (2, "fact_orders", sources.lines, qty, wh.fact_orders),
        (3, "fact_orders", sources.lines, disc, wh.fact_orders),
        (4, "dim_customers", sources.customers, alias, wh.dim_customers),
        (4, "dim_suppliers", sources.suppliers, alias, wh.dim_suppliers),
    ]
    cols = ("oe_east", "oe_west")
    pieces = []
    for rule_no, target_table, src, pred, tgt in specs:
        labels = {"rule_no": rule_no, "target_table": target_table}
        pieces.append(_counts(src, pred, labels, cols, "target", False))
        pieces.append(_counts(tgt, pred, labels, cols, "target", True))
    out = _pair_counts(pieces, ["rule_no", "target_table"], [*cols, "target"])
    return out.withColumn("rule_no", F.col("rule_no").cast("int"))


def trace_flagged_keys(wh: Warehouse) -> DataFrame:
    """For rules 5 and 7 to 11: each flagged source key and whether it reached its target."""
    f = wh.flagged
    cust = f.customers.where(F.col(flag(5))).select(
        F.lit(5).alias("rule_no"), "source_db", F.col("CustomerID").alias("key_value")
    ).distinct()
    cust = cust.join(
        wh.dim_customers.select(F.col("CustomerID").alias("key_value"), F.lit(True).alias("_hit")).distinct(),
        "key_value", "left",
    )
    staged = wh.stage_rows.select(F.col("OrderID").cast("string").alias("key_value"), F.lit(True).alias("_hit"))
    orders = _union([
        f.orders.where(F.col(flag(n))).select(F.lit(n).alias("rule_no"), "source_db",
                                              F.col("OrderID").cast("string").alias("key_value"))
        for n in (8, 9, 11)
    ]).distinct().join(staged, "key_value", "left")
    fact_orders = wh.fact_orders.select(F.col("OrderID").cast("string").alias("key_value")).distinct().withColumn(
        "_hit", F.lit(True)
    )
    r10 = f.orders.where(F.col(flag(10))).select(
        F.lit(10).alias("rule_no"), "source_db", F.col("OrderID").cast("string").alias("key_value")
    ).distinct().join(fact_orders, "key_value", "left")
    line_key = F.concat(F.col("OrderID").cast("string"), F.lit(":"), F.coalesce(F.col("ProductID").cast("string"), F.lit("")))
    r7 = f.lines.where(F.col(flag(7))).select(
        F.lit(7).alias("rule_no"), "source_db", "OrderID", "ProductID", line_key.alias("key_value")
    ).distinct()
    fact_pairs = wh.fact_orders.join(wh.dim_products.select("ProductKey", "ProductID"), "ProductKey").select(
        F.col("OrderID").alias("_f_o"), F.col("ProductID").alias("_f_p"), F.lit(True).alias("_hit")
    ).distinct()
    r7 = r7.join(fact_pairs, (F.col("OrderID") == F.col("_f_o")) & (F.col("ProductID") == F.col("_f_p")), "left")
    r7 = r7.select("rule_no", "source_db", "key_value", "_hit")
    out = _union([cust.select("rule_no", "source_db", "key_value", "_hit"),
                  orders.select("rule_no", "source_db", "key_value", "_hit"),
                  r10.select("rule_no", "source_db", "key_value", "_hit"), r7])
    return out.select(F.col("rule_no").cast("int"), "source_db", "key_value",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("reached"))


def audit_dimension_lineage(sources: Sources, wh: Warehouse) -> DataFrame:
    """Dimension values with no source counterpart; a correct load returns no rows."""
    cats = sources.categories.select("CategoryName").where(F.col("CategoryName").isNotNull()).distinct()
    bad_cat = wh.dim_products.select("CategoryName").distinct().join(cats, "CategoryName", "left_anti")
    prods = sources.products.select("ProductID").distinct()
    bad_prod = wh.dim_products.select("ProductID").join(prods, "ProductID", "left_anti")
    sups = sources.suppliers.select("SupplierID").distinct()
    bad_sup = wh.dim_suppliers.select("SupplierID").join(sups, "SupplierID", "left_anti")
    return _union([
        bad_cat.select(F.lit("dim_products").alias("dimension"), F.lit("CategoryName").alias("column_name"),
                       F.col("CategoryName").alias("value")),
        bad_prod.select(F.lit("dim_products").alias("dimension"), F.lit("ProductID").alias("column_name"),
                        F.col("ProductID").cast("string").alias("value")),
        bad_sup.select(F.lit("dim_suppliers").alias("dimension"), F.lit("SupplierID").alias("column_name"),
                       F.col("SupplierID").cast("string").alias("value")),
    ])


def _winning_source_rows(flagged: DataFrame, key: str) -> DataFrame:
    from starweave.operators.keys import first_by_source
    return first_by_source(flagged, [key])


def audit_fixes(wh: Warehouse) -> DataFrame:
    """Every dimension value the load repaired, beside the winning source copy's value."""
    out = []
    for dim_name, flagged, dim, key in (
        ("dim_customers", wh.flagged.customers, wh.dim_customers, "CustomerID"),
        ("dim_suppliers", wh.flagged.suppliers, wh.dim_suppliers, "SupplierID"),
    ):
        src = _winning_source_rows(flagged.select("source_db", "row_id", key, "Country", flag(4)), key)
        d = dim.select(key, F.col("Country").alias("_wh"))
        j = src.where(F.col(flag(4))).join(d, key).where(~F.col("Country").eqNullSafe(F.col("_wh")))
        out.append(j.select(F.lit(dim_name).alias("dimension"), F.col(key).cast("string").alias("natural_key"),
                            F.lit("Country").alias("column_name"), F.col("Country").alias("source_value"),
                            F.col("_wh").alias("warehouse_value")))
    accepted = wh.flagged.products.where(~(F.col(flag(1)) | F.col(flag(6))))
    src = _winning_source_rows(accepted.select("source_db", "row_id", "ProductID", "ProductName", flag(12)), "ProductID")
    d = wh.dim_products.select("ProductID", F.col("ProductName").alias("_wh"))
    j = src.where(F.col(flag(12))).join(d, "ProductID").where(~F.col("ProductName").eqNullSafe(F.col("_wh")))
    out.append(j.select(F.lit("dim_products").alias("dimension"), F.col("ProductID").cast("string").alias("natural_key"),
                        F.lit("ProductName").alias("column_name"), F.col("ProductName").alias("source_value"),
                        F.col("_wh").alias("warehouse_value")))
    return _union(out)


FACT_PARENTS = {"ProductKey": ("dim_products", "ProductKey"), "CustomerKey": ("dim_customers", "CustomerKey"),
                "SupplierKey": ("dim_suppliers", "SupplierKey"), "OrderDateKey": ("dim_time", "TimeKey"),
                "RequiredDateKey": ("dim_time", "TimeKey"), "ShippedDateKey": ("dim_time", "TimeKey")}


# A long key as the number of its block of 64 neighbouring keys and its bit in that block.
_BLOCK, _BIT = "shiftright(_key, 6)", "shiftleft(1L, cast(_key & 63 AS int))"


def key_blocks(keys: DataFrame) -> DataFrame:
    """The distinct ``_key`` per ``column_name``, with a row for each block of 64 neighbouring keys.

    Surrogate keys have few gaps, so that there are far fewer blocks than keys, and tasks hold and shuffle only those.
    """
    return keys.where(F.col("_key").isNotNull()).groupBy("column_name", F.expr(_BLOCK).alias("_block")).agg(
        F.bit_or(F.expr(_BIT)).alias("_bits"))


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per key column whose value has no dimension row.

    The unknown keys are found first and saved.  Fact rows are searched only if there are any.
    """
    fact = tables["fact_orders"]
    keys = lambda df, column, key: df.select(F.lit(column).alias("column_name"), F.col(key).cast("long").alias("_key"))
    used = _union([keys(fact, c, c) for c in FACT_PARENTS])
    known = key_blocks(_union([keys(tables[t], c, k) for c, (t, k) in FACT_PARENTS.items()])).withColumnRenamed("_bits", "_known")
    unknown = save_and_reload(key_blocks(used).join(known, ["column_name", "_block"], "left").select(
        "column_name", "_block", F.expr("_bits & ~coalesce(_known, 0L)").alias("_unknown")).where(F.col("_unknown") != 0))
    bad = used.withColumns({"_block": F.expr(_BLOCK), "_bit": F.expr(_BIT)}).join(unknown, ["column_name", "_block"]).where(
        F.col("_bit").bitwiseAND(F.col("_unknown")) != 0).groupBy("column_name").agg(F.count(F.lit(1)).alias("_rows"))
    # A row per column keeps columns in the result that have no violation.
    columns = fact.sparkSession.createDataFrame([(c, 0) for c in FACT_PARENTS], "column_name string, _rows long")
    return bad.unionByName(columns).groupBy("column_name").agg(F.sum("_rows").alias("bad_rows")).select(
        F.lit("fact_orders").alias("table_name"), F.lit("fk").alias("check_kind"), "column_name", "bad_rows")


PRIMARY_KEYS = {"dim_customers": "CustomerKey", "dim_suppliers": "SupplierKey", "dim_products": "ProductKey",
                "dim_time": "TimeKey", "stage_orders": "OrderID"}
REQUIRED = {"dim_time": "TimeKey", "stage_orders": "OrderID", "fact_orders": "ShipperCompany"}


def _primary_key_violations(table: str, rows: DataFrame) -> DataFrame:
    column = PRIMARY_KEYS[table]
    bad = check_primary_key(rows, [column]).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("bad_rows"))
    return bad.select(F.lit(table).alias("table_name"), F.lit("pk").alias("check_kind"),
                      F.lit(column).alias("column_name"), "bad_rows")


def _missing_values(table: str, rows: DataFrame) -> DataFrame:
    return check_not_null(rows, [REQUIRED[table]]).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("check_kind"), "column_name", F.col("bad_rows").cast("long"))


def warehouse_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key and not-null violations of a loaded warehouse, one row per check."""
    return _union([*(_primary_key_violations(t, tables[t]) for t in PRIMARY_KEYS), foreign_key_violations(tables),
                   *(_missing_values(t, tables[t]) for t in REQUIRED)])


def changed_constraint_check(before: dict[str, DataFrame], tables: dict[str, DataFrame],
                             added: dict[str, DataFrame]) -> DataFrame:
    """``warehouse_constraint_check`` of tables that came from a sound version (``before``) by a change.

    ``added`` has the rows that the change wrote; tables without an entry are as they were.  Only these rows
    are checked, against the keys that all rows have.  Rows that stayed can only be broken by a dimension
    row that went, so the fact is searched for its key, and only if there is one.
    """
    changed = {t: added.get(t, df.limit(0)) for t, df in tables.items()}
    checks = [_missing_values(t, changed[t]) for t in REQUIRED]
    for table, key in PRIMARY_KEYS.items():
        new = changed[table].select(F.col(key).alias("_new")).distinct()
        checks.append(_primary_key_violations(
            table, tables[table].select(key).join(new, F.col(key).eqNullSafe(F.col("_new")), "left_semi")))

    fact, gone = tables["fact_orders"], {}
    for table in sorted({t for t, _ in FACT_PARENTS.values()} & set(added)):
        key = PRIMARY_KEYS[table]
        keys = before[table].select(key).join(tables[table], key, "left_anti").distinct()
        if not keys.isEmpty():
            gone[table] = keys
    # Keys that went count as present here, because the search below finds all rows that use them.
    parents = {t: tables[t].select(PRIMARY_KEYS[t]).unionByName(gone[t]) if t in gone else tables[t]
               for t, _ in FACT_PARENTS.values()}
    orphans = [foreign_key_violations(parents | {"fact_orders": changed["fact_orders"]})]
    for column, (table, key) in FACT_PARENTS.items():
        if table in gone:
            left = fact.select(column).join(gone[table].select(F.col(key).alias("_gone")), F.col(column) == F.col("_gone"), "left_semi")
            orphans.append(left.agg(F.count(F.lit(1)).alias("bad_rows")).select(
                F.lit("fact_orders").alias("table_name"), F.lit("fk").alias("check_kind"), F.lit(column).alias("column_name"), "bad_rows"))
    checks.append(_union(orphans).groupBy("table_name", "check_kind", "column_name").agg(F.sum("bad_rows").alias("bad_rows")))
    return _union(checks)


def source_key_check(sources: Sources) -> DataFrame:
    """Natural keys repeated or NULL within one source table."""
    def key_text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    specs = [
        ("src_customers", sources.customers, F.coalesce(F.upper(F.rtrim("CustomerID")), F.lit("")),
         F.col("CustomerID").isNull()),
        ("src_suppliers", sources.suppliers, key_text("SupplierID"), F.col("SupplierID").isNull()),
        ("src_categories", sources.categories, key_text("CategoryID"), F.col("CategoryID").isNull()),
        ("src_shippers", sources.shippers, key_text("ShipperID"), F.col("ShipperID").isNull()),
        ("src_products", sources.products, key_text("ProductID"), F.col("ProductID").isNull()),
        ("src_orders", sources.orders, key_text("OrderID"), F.col("OrderID").isNull()),
        ("src_order_details", sources.lines, F.concat(key_text("OrderID"), F.lit(":"), key_text("ProductID")),
         F.col("OrderID").isNull() | F.col("ProductID").isNull()),
    ]
    out = []
    for name, df, key, null_part in specs:
        g = df.groupBy("source_db", key.alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"), F.max(null_part).alias("_null")
        )
        out.append(g.where((F.col("row_count") > 1) | F.col("_null")).select(
            F.lit(name).alias("table_name"), "source_db", "key_value", "row_count"))
    return _union(out)


def source_schema_validation(sources: Sources) -> DataFrame:
    """Every source text value longer than its declared length (trailing blanks not counted)."""
    out = []
    for table in SOURCE_TABLES:
        lengths = declared_lengths(table)
        if not lengths:
            continue
        df = sources.table(table)
        checks = F.array(*[
            F.when(trimmed_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("declared_length"),
                                                    trimmed_length(c).cast("int").alias("actual_length")))
            for c, n in lengths.items()
        ])
        exploded = df.select("row_id", F.explode(F.array_compact(checks)).alias("_v"))
        out.append(exploded.select(F.lit(table).alias("table_name"), "row_id", "_v.column_name",
                                   F.col("_v.declared_length").alias("declared_length"), "_v.actual_length"))
    return _union(out)


def table_row_counts(sources: Sources) -> DataFrame:
    """Rows per (source_db, table_name) of the checked source tables."""
    out = []
    for table in ("src_customers", "src_suppliers", "src_products", "src_orders", "src_order_details"):
        out.append(sources.table(table).groupBy("source_db").agg(F.count(F.lit(1)).alias("table_rows")).select(
            "source_db", F.lit(ENTITY_OF_TABLE[table]).alias("table_name"), "table_rows"))
    return _union(out)


def dq_findings_summary(findings: DataFrame, sources: Sources) -> DataFrame:
    """Findings per source, table, rule and action, beside the table's row count."""
    counts = findings.groupBy("source_db", "table_name", "rule_no", "action").agg(
        F.count(F.lit(1)).alias("findings"))
    return counts.join(F.broadcast(table_row_counts(sources)), ["source_db", "table_name"], "left")


def dq_log_reconcile(supplied: DataFrame, findings: DataFrame) -> DataFrame:
    """Supplied findings against evaluated ones, per (source_db, table_name, rule_no)."""
    key = ["source_db", "table_name", "row_id", "rule_no", "action"]
    a = supplied.select(*key).distinct().withColumn("_a", F.lit(True))
    b = findings.select(*key).distinct().withColumn("_b", F.lit(True))
    j = a.join(b, [c for c in key], "full_outer")
    return j.groupBy("source_db", "table_name", "rule_no").agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("in_both"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("only_supplied"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).alias("only_rules"),
    )


def dq_findings_review_sample(findings: DataFrame, per_group: int = 25) -> DataFrame:
    """Up to ``per_group`` findings per (table_name, rule_no) for review by hand.

    Rows are picked by a hash of their identity, so the sample is spread
    across sources and stable across runs.  The row-number filter lets Spark
    keep only each task's first rows per group before the shuffle.
    """
    from pyspark.sql import Window

    order = F.xxhash64("source_db", "row_id", "rule_no")
    w = Window.partitionBy("table_name", "rule_no").orderBy(order, "source_db", "row_id")
    ranked = findings.distinct().withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") <= per_group).drop("_rn")

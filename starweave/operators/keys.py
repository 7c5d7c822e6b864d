"""Keys and constraints on plain Parquet tables.

Parquet has no identity columns, primary keys or foreign keys, so they are
built and checked here:

- ``first_by_source`` keeps one row per natural key, the copy from the
  highest-ranked source winning, as a partial aggregate (no window, so a key
  repeated on many rows never lands in one task).
- ``assign_surrogate_keys`` numbers new natural keys after the largest existing
  key, in key order, without moving all rows to one partition.
- ``check_primary_key`` and ``check_not_null`` count violations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.sources.scratch import save_and_reload
from starweave.sources.tables import SOURCE_ORDER


def source_rank(c: Column | str = "source_db", order: tuple[str, ...] = SOURCE_ORDER) -> Column:
    """Position of a source in the precedence order; unknown sources rank last."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(col == name, F.lit(i)).otherwise(expr)
    return expr


def source_rank_sql(c: str = "source_db", order: tuple[str, ...] = SOURCE_ORDER) -> str:
    """``source_rank`` as SQL text."""
    branches = " ".join(f"WHEN '{name}' THEN {i}" for i, name in enumerate(order))
    return f"CASE `{c}` {branches} ELSE {len(order)} END"


def first_by_source(df: DataFrame, keys: list[str], order: tuple[str, ...] = SOURCE_ORDER,
                    tie_break: str = "row_id") -> DataFrame:
    """One row per key: the row from the earliest source, then the smallest ``tie_break``.

    Rows with a NULL key form their own group, as in a GROUP BY.  The winner is
    a ``min_by`` partial aggregate, so repeats of a key are combined before the
    shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    row = "struct(" + ", ".join(f"`{c}`" for c in cols) + ")"
    ranking = f"struct({source_rank_sql('source_db', order)} AS _rank, `{tie_break}` AS _tie)"
    picked = df.groupBy(*keys).agg(F.expr(f"min_by({row}, {ranking})").alias("_w"))
    return picked.select(*keys, "_w.*")


def first_of_few_repeats(df: DataFrame, key: str) -> DataFrame:
    """``first_by_source`` for a key that only few rows share, such as an order's id.

    The repeated keys are found from the key column alone and saved.  Only their rows are grouped, so
    the others need not be shuffled.
    """
    repeated = save_and_reload(df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(
        (F.col("_rows") > 1) & F.col(key).isNotNull()).select(key))
    rows = df.join(repeated.withColumn("_several", F.lit(True)), key, "left").withColumn(
        "_several", F.coalesce("_several", F.col(key).isNull()))
    shared = first_by_source(rows.where("_several").drop("_several"), [key])
    return rows.where(~F.col("_several")).select(shared.columns).unionByName(shared)


def assign_surrogate_keys(spark: SparkSession, natural_keys: DataFrame, key_col: str, surrogate_col: str,
                          existing: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Give each natural key without a surrogate key the next number after the current maximum.

    ``natural_keys`` holds distinct, non-NULL values of ``key_col``.  Keys
    already in ``existing`` (columns ``key_col`` and ``surrogate_col``) keep
    their numbers; new ones get max+1, max+2, ... in ascending ``key_col``
    order, gap-free.  The keys are range-partitioned and sorted, the sorted
    partitions are saved so their boundaries stay fixed, and each row's
    number is its position in its partition plus the count of all earlier
    partitions.  Only one count per partition returns to the driver.

    Returns ``(key_col, surrogate_col)`` for the new keys only.
    """
    new = natural_keys.select(key_col)
    base = 0
    if existing is not None:
        new = new.join(existing.select(key_col), key_col, "left_anti")
        top = existing.agg(F.max(surrogate_col)).head()[0]
        base = int(top or 0)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = save_and_reload(
        new.repartitionByRange(n, F.col(key_col).asc())
        .sortWithinPartitions(F.col(key_col).asc())
        .select(
            key_col,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    counts = sorted(positioned.groupBy("_pid").count().collect())
    offsets, running = [], base
    for row in counts:
        offsets.append((row["_pid"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_offset", T.LongType())])
    )
    local_pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return positioned.join(F.broadcast(offset_df), "_pid").select(
        key_col, (F.col("_offset") + local_pos + F.lit(1)).cast("long").alias(surrogate_col)
    )


def keyed(spark: SparkSession, rows: DataFrame, key_col: str, surrogate_col: str,
          existing: DataFrame | None = None) -> DataFrame:
    """``rows`` (one per ``key_col``) with a stable surrogate key column in front."""
    natural = rows.select(key_col).where(F.col(key_col).isNotNull())
    new_keys = assign_surrogate_keys(spark, natural, key_col, surrogate_col, existing)
    mapping = new_keys
    if existing is not None:
        mapping = existing.select(key_col, surrogate_col).unionByName(new_keys)
    out = rows.join(mapping, key_col, "left")
    return out.select(surrogate_col, *rows.columns)


# --- constraint checks ------------------------------------------------------

def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose key is NULL in any part or appears on more than one row."""
    null_part = F.lit(False)
    for c in cols:
        null_part = null_part | F.col(c).isNull()
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(null_part | (F.col("rows") > 1))


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: the number of NULL values."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, bad_rows)")

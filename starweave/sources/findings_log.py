"""The findings log delivered by an upstream checker.

The supplied log is noisy: source, table and action names vary in case,
blanks and brackets, and rows repeat.  It is normalised once, and a load that
acts on it turns it into the same flag columns the rule engine produces, so
every downstream step is shared between the two modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.rules import RULES, TABLE_RULES, flag


def normalize_log(log: DataFrame) -> DataFrame:
    """Distinct findings with source, table and action names normalised.

    source_db and action are trimmed and lower-cased; table_name is trimmed,
    stripped of square brackets, lower-cased, with each run of inner blanks
    replaced by one underscore (``[Order Details]`` gives ``order_details``).
    """
    table = F.lower(F.trim(F.regexp_replace(F.trim("table_name"), r"[\[\]]", "")))
    return log.select(
        F.lower(F.trim("source_db")).alias("source_db"),
        F.regexp_replace(table, r"\s+", "_").alias("table_name"),
        "row_id",
        F.col("rule_no").cast("int").alias("rule_no"),
        F.lower(F.trim("action")).alias("action"),
    ).dropDuplicates()


def effective_findings(normalized_log: DataFrame) -> DataFrame:
    """Logged findings that a load acts on: those naming the action their rule expects."""
    cond = None
    for n, r in RULES.items():
        c = (F.col("rule_no") == n) & (F.col("action") == r.action) & F.col("table_name").isin(*r.tables)
        cond = c if cond is None else cond | c
    return normalized_log.where(cond)


def flags_from_log(df: DataFrame, normalized_log: DataFrame, table_name: str,
                   rules: tuple[int, ...] | None = None) -> DataFrame:
    """Attach rule flags to a source table from the log instead of evaluating the rules.

    The log is reduced to one row of flags per (source_db, row_id) before the
    join, so the join never multiplies rows; findings for unknown row_ids
    simply find no partner.
    """
    rules = rules or TABLE_RULES[table_name]
    logged = effective_findings(normalized_log).where(F.col("table_name") == table_name)
    per_row = logged.groupBy(F.col("source_db").alias("_l_src"), F.col("row_id").alias("_l_row")).agg(
        *[F.max(F.col("rule_no") == n).alias(f"_l_{n}") for n in rules]
    )
    out = df.drop(*[flag(n) for n in rules if flag(n) in df.columns])
    out = out.join(per_row, (F.col("source_db") == F.col("_l_src")) & (F.col("row_id") == F.col("_l_row")), "left")
    out = out.withColumns({flag(n): F.coalesce(F.col(f"_l_{n}"), F.lit(False)) for n in rules})
    return out.drop("_l_src", "_l_row", *[f"_l_{n}" for n in rules])

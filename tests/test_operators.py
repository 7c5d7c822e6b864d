"""Operators on small rows built here, including awkward ones (NULLs, blanks, repeats)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starweave.operators.keys import assign_surrogate_keys, first_by_source
from starweave.operators.rules import flag, line_row_flags, party_flags
from starweave.operators.actions import cascade_reject
from starweave.plans.calendar import build_dim_time
from starweave.sources.findings_log import normalize_log


def test_calendar_edges(spark):
    rows = {r["TimeKey"]: r for r in build_dim_time(spark).collect()}
    assert len(rows) == 1097
    # TimeKey, day name, weekday (Sunday = 1), day of year, US week number
    expected = {
        0: ("Monday", 2, 1, 1),
        6: ("Sunday", 1, 7, 2),
        59: ("Thursday", 5, 60, 9),
        365: ("Tuesday", 3, 366, 53),
        1095: ("Thursday", 5, 365, 53),
        -1: ("Friday", 6, 365, 53),
    }
    for key, (day, dow, doy, week) in expected.items():
        r = rows[key]
        assert (r["Day"], r["DayOfWeek"], r["DayOfYear"], r["WeekOfYear"]) == (day, dow, doy, week)
    assert rows[-1]["Date"] == dt.datetime(9999, 12, 31)


def test_surrogate_keys_are_gap_free_and_independent_of_partitioning(spark):
    codes = [f"C{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(c,) for c in codes], "CustomerID string")
    for parts in (1, 3, 8):
        keys = assign_surrogate_keys(spark, df.repartition(parts), "CustomerID", "CustomerKey", partitions=parts)
        got = sorted((r["CustomerID"], r["CustomerKey"]) for r in keys.collect())
        assert got == [(c, i + 1) for i, c in enumerate(codes)]


def test_surrogate_keys_keep_existing_and_continue_after_maximum(spark):
    existing = spark.createDataFrame([("B", 7), ("D", 2)], "CustomerID string, CustomerKey long")
    new = spark.createDataFrame([("A",), ("B",), ("C",)], "CustomerID string")
    got = sorted((r[0], r[1]) for r in assign_surrogate_keys(spark, new, "CustomerID", "CustomerKey", existing).collect())
    assert got == [("A", 8), ("C", 9)]


def test_first_by_source_prefers_rank_then_row_id(spark):
    df = spark.createDataFrame(
        [("r3", "oe_west", 1, "w"), ("r2", "oe_east", 1, "e2"), ("r1", "oe_east", 1, "e1"), ("r9", "oe_west", 2, "x")],
        "row_id string, source_db string, k int, v string")
    got = {r["k"]: r["v"] for r in first_by_source(df, ["k"]).collect()}
    assert got == {1: "e1", 2: "x"}


def test_party_flags_ignore_case_and_trailing_blanks(spark):
    rows = [("a", "oe_east", "US ", "12345"), ("b", "oe_east", "united states", "1234"),
            ("c", "oe_east", "U.S.A.", None), ("d", "oe_east", None, "12345  "), ("e", "oe_east", "BRITAIN", " 1234")]
    df = spark.createDataFrame(rows, "row_id string, source_db string, Country string, PostalCode string")
    got = {r["row_id"]: (r[flag(4)], r[flag(5)]) for r in party_flags(df).collect()}
    assert got == {"a": (True, False), "b": (True, True), "c": (False, False), "d": (False, False),
                   "e": (True, False)}


def test_line_rules_and_cascade(spark):
    schema = "row_id string, source_db string, OrderID long, ProductID long, UnitPrice decimal(19,4), " \
             "Quantity smallint, Discount float"
    rows = [
        ("l1", "oe_east", 1, 1, Decimal("10"), 0, 0.0),      # rule 2: rejected, order 1 is bad
        ("l2", "oe_east", 1, 2, Decimal("400"), 1, 0.75),    # rule 3: exempt from the cascade
        ("l3", "oe_east", 1, 4, Decimal("3"), 1, 0.0),       # cascaded
        ("l4", "oe_east", 2, 1, Decimal("301"), None, 0.6),  # rules 2 and 3: its own reject wins
        ("l5", "oe_west", 1, 1, Decimal("5"), 2, 0.5),       # other source, same OrderID: untouched
        ("l6", "oe_east", 3, 1, Decimal("300"), 1, 0.9),     # price exactly 300: no rule 3
    ]
    df = spark.createDataFrame(rows, schema).withColumn(flag(7), F.lit(False))
    flagged = line_row_flags(df)
    kept = {r["row_id"]: r["exempted"] for r in cascade_reject(flagged).collect()}
    assert kept == {"l2": True, "l5": False, "l6": False}


def test_log_names_are_normalised(spark):
    # Made-up log rows with the spellings a checker may deliver.
    rows = [(" OE_EAST", "[Order Details]", "x", 2, "Reject "), ("oe_east", "order   details ", "x", 2, "REJECT"),
            ("oe_west", "Orders", "y", 9, "FIX"), ("oe_west", "ORDERS ", "y", 9, "allow")]
    df = spark.createDataFrame(rows, "source_db string, table_name string, row_id string, rule_no int, action string")
    got = sorted(tuple(r) for r in normalize_log(df).collect())
    assert got == [("oe_east", "order_details", "x", 2, "reject"), ("oe_west", "orders", "y", 9, "allow"),
                   ("oe_west", "orders", "y", 9, "fix")]

"""Rules declared by a caller: their findings against SQL, their effect on the load, and wrong declarations."""

import pytest
from compare import compare, data_dir
from pyspark.sql import functions as F

from starweave.operators.declared import DeclaredRule
from starweave.plans.publish import load_warehouse
from starweave.sources.tables import read_sources

RULES = (
    DeclaredRule(21, "orders", "OrderDate", "range", "reject", {"low": "1996-06-01", "high": "1998-03-31"}),
    DeclaredRule(22, "suppliers", "Country", "list", "fix", {"values": ["america", "U.S.A."]}, "USA"),
    DeclaredRule(23, "products", "ProductName", "length", "reject", {"most": 12}),
    DeclaredRule(24, "customers", "PostalCode", "pattern", "allow", {"regex": r"\d{5}"}),
    DeclaredRule(25, "order_details", "OrderID", "reference", "reject", {"table": "orders", "column": "OrderID"}),
    DeclaredRule(26, "orders", "OrderID", "total", "reject",
                 {"table": "order_details", "column": "OrderID", "of": "Quantity", "most": 100}),
    DeclaredRule(27, "orders", "OrderID", "reference", "allow", {"table": "order_details", "column": "OrderID"}),
)

FINDINGS = """
SELECT source_db, 'orders' AS table_name, row_id, 21 AS rule_no, 'reject' AS action FROM src_orders
WHERE OrderDate < '1996-06-01' OR OrderDate > '1998-03-31'
UNION ALL SELECT source_db, 'suppliers', row_id, 22, 'fix' FROM src_suppliers WHERE upper(rtrim(Country)) IN ('AMERICA', 'U.S.A.')
UNION ALL SELECT source_db, 'products', row_id, 23, 'reject' FROM src_products WHERE length(rtrim(ProductName)) > 12
UNION ALL SELECT source_db, 'customers', row_id, 24, 'allow' FROM src_customers WHERE NOT regexp_full_match(PostalCode, '[0-9]{5}')
UNION ALL SELECT source_db, 'order_details', row_id, 25, 'reject' FROM src_order_details l
WHERE NOT EXISTS (FROM src_orders o WHERE o.source_db = l.source_db AND o.OrderID = l.OrderID)
UNION ALL SELECT source_db, 'orders', row_id, 26, 'reject' FROM src_orders o
WHERE (SELECT sum(Quantity) FROM src_order_details l WHERE o.source_db = l.source_db AND o.OrderID = l.OrderID) > 100
UNION ALL SELECT source_db, 'orders', row_id, 27, 'allow' FROM src_orders o
WHERE NOT EXISTS (FROM src_order_details l WHERE o.source_db = l.source_db AND o.OrderID = l.OrderID)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_declared_rules_take_part_in_findings_load_and_audit(spark, tmp_path, folder):
    source_dir = data_dir(folder)
    sources = read_sources(spark, source_dir)
    tables = load_warehouse(spark, sources, str(tmp_path / "with"), rules=RULES)
    own = tables["findings"].where("rule_no > 20")
    assert compare(own, source_dir, FINDINGS) == []
    audit = {r.rule_no: (r.source_rows, r.warehouse_rows) for r in tables["declared_rule_audit"].collect()}
    assert {n: before for n, (before, _) in audit.items() if before} == {r.rule_no: r["count"] for r in own.groupBy("rule_no").count().collect()}
    assert all(audit[n][1] == 0 for n in (21, 22, 25))
    # A name may grow when it is upper-cased, but none that was too long is left.
    assert tables["dim_products"].where(F.char_length(F.rtrim("ProductName")) > 13).isEmpty()

    rejected = own.where("rule_no IN (21, 26)").select("row_id")
    kept = sources.orders.join(rejected, "row_id", "left_anti").select("source_db", "OrderID")
    assert tables["stage_orders"].select("source_db", "OrderID").join(kept, ["source_db", "OrderID"], "left_anti").isEmpty()
    plain = load_warehouse(spark, sources, str(tmp_path / "without"))
    assert plain["findings"].exceptAll(tables["findings"]).isEmpty()
    assert 0 < tables["fact_orders"].count() < plain["fact_orders"].count()


@pytest.mark.parametrize("problem, entry", [
    ("built-in", (3, "orders", "OrderDate", "range", "allow", {"low": "1996-01-01"})),
    ("can't be rejected", (30, "customers", "Country", "list", "reject", {"values": ["x"]})),
    ("parameters of length", (30, "customers", "Country", "length", "allow", {"least": 3})),
    ("unknown check", (30, "customers", "Country", "shape", "allow", {"least": 3})),
    ("replacement", (30, "customers", "Country", "length", "fix", {"most": 3})),
])
def test_wrong_declarations_are_named(problem, entry):
    with pytest.raises(ValueError, match=problem):
        DeclaredRule(*entry)

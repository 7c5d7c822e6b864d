"""Reference SQL (DuckDB dialect) for audits, profiles and customer and carrier reports.

Like ``reference_sql``, whose common table expressions it shares, it is written from
the definitions of the jobs and not from the Spark code.
"""

from __future__ import annotations

from starweave.reference_sql import _COUNTRY, _FLAGS, _LOADS, DQ_LOG_NORMALIZE_SQL

FLAGGED_VALUE_FIX_SQL = "WITH " + _FLAGS + """
SELECT 'orders' AS table_name, row_id, 'ShipVia' AS column_name, CAST(ShipVia AS VARCHAR) AS old_value, 'Unitec' AS new_value
FROM ord_f WHERE r9
UNION ALL SELECT 'products', row_id, 'ProductName', ProductName, replace(upper(ProductName), 'ẞ', 'SS') FROM prod_f WHERE r12
"""

DQ_LOG_RECONCILE_SQL = "WITH " + _FLAGS + ", supplied AS (" + DQ_LOG_NORMALIZE_SQL + """)
SELECT source_db, table_name, rule_no, count(*) FILTER (WHERE a AND b) AS in_both,
       count(*) FILTER (WHERE a AND b IS NULL) AS only_supplied, count(*) FILTER (WHERE b AND a IS NULL) AS only_rules
FROM (SELECT *, true AS a FROM supplied) FULL JOIN (SELECT *, true AS b FROM findings)
  USING (source_db, table_name, row_id, rule_no, action)
GROUP BY 1, 2, 3
"""

# Declared text lengths per table.
_PARTY_LENGTHS = {"CompanyName": 40, "ContactName": 30, "ContactTitle": 30, "Address": 60, "City": 15, "Region": 15,
                  "PostalCode": 10, "Country": 15, "Phone": 24, "Fax": 24}
_LENGTHS = {
    "src_customers": {"CustomerID": 5, **_PARTY_LENGTHS}, "src_suppliers": _PARTY_LENGTHS,
    "src_categories": {"CategoryName": 15}, "src_shippers": {"CompanyName": 40, "Phone": 24},
    "src_products": {"ProductName": 40, "QuantityPerUnit": 20},
    "src_orders": {"ShipName": 40, "ShipAddress": 60, "ShipCity": 15, "ShipRegion": 15, "ShipPostalCode": 10, "ShipCountry": 15},
}
SOURCE_SCHEMA_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, {n} AS declared_length, "
    f"length(rtrim({column})) AS actual_length FROM {table} WHERE length(rtrim({column})) > {n}"
    for table, columns in _LENGTHS.items() for column, n in columns.items())

_KEYS = {"src_customers": "upper(rtrim(CustomerID))", "src_suppliers": "SupplierID", "src_categories": "CategoryID",
         "src_shippers": "ShipperID", "src_products": "ProductID", "src_orders": "OrderID"}
SOURCE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, source_db, coalesce(CAST({key} AS VARCHAR), '') AS key_value, count(*) AS row_count "
    f"FROM {table} GROUP BY source_db, {key} HAVING count(*) > 1 OR {key} IS NULL" for table, key in _KEYS.items()) + """
UNION ALL SELECT 'src_order_details', source_db, coalesce(CAST(OrderID AS VARCHAR), '') || ':' || coalesce(CAST(ProductID AS VARCHAR), ''),
       count(*)
FROM src_order_details GROUP BY source_db, OrderID, ProductID HAVING count(*) > 1 OR OrderID IS NULL OR ProductID IS NULL
"""

_ALIAS = "lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain')"
_BEFORE_AFTER = (
    (1, "dim_products", "prod_f", "r1", "UnitPrice IS NULL OR UnitPrice < 0"),
    (2, "fact_orders", "line_f", "r2", "Quantity IS NULL OR Quantity <= 0"),
    (3, "fact_orders", "line_f", "r3", "Discount > 0.5 AND UnitPrice > 300"),
    (4, "dim_customers", "cust_f", "r4", _ALIAS),
    (4, "dim_suppliers", "sup_f", "r4", _ALIAS),
)
AUDIT_BEFORE_AFTER_SQL = "WITH " + _LOADS + " UNION ALL ".join(
    f"""SELECT {rule} AS rule_no, '{target}' AS target_table,
    (SELECT count(*) FROM {source} WHERE {fired} AND source_db = 'oe_east') AS oe_east,
    (SELECT count(*) FROM {source} WHERE {fired} AND source_db = 'oe_west') AS oe_west,
    (SELECT count(*) FROM {'fact' if target == 'fact_orders' else target} WHERE {test}) AS target"""
    for rule, target, source, fired, test in _BEFORE_AFTER)

TRACE_FLAGGED_KEYS_SQL = "WITH " + _LOADS + """
SELECT DISTINCT 5 AS rule_no, source_db, CustomerID AS key_value, CustomerID IN (SELECT CustomerID FROM dim_customers) AS reached
FROM cust_f WHERE r5
UNION ALL SELECT DISTINCT 7, source_db, OrderID || ':' || coalesce(CAST(ProductID AS VARCHAR), ''),
       EXISTS (SELECT 1 FROM fact f JOIN dim_products p ON p.ProductKey = f.ProductKey
               WHERE f.OrderID = l.OrderID AND p.ProductID = l.ProductID)
FROM line_f l WHERE r7
UNION ALL SELECT DISTINCT 8, source_db, CAST(OrderID AS VARCHAR), OrderID IN (SELECT OrderID FROM stage)
FROM ord_f WHERE bad_customer OR no_address
UNION ALL SELECT DISTINCT 9, source_db, CAST(OrderID AS VARCHAR), OrderID IN (SELECT OrderID FROM stage) FROM ord_f WHERE r9
UNION ALL SELECT DISTINCT 10, source_db, CAST(OrderID AS VARCHAR), OrderID IN (SELECT OrderID FROM fact) FROM ord_f WHERE r10
UNION ALL SELECT DISTINCT 11, source_db, CAST(OrderID AS VARCHAR), OrderID IN (SELECT OrderID FROM stage) FROM ord_f WHERE r11
"""

AUDIT_FIXES_SQL = "WITH " + _LOADS + f""",
won_customers AS (SELECT CustomerID, arg_min(Country, ({{'k': CASE source_db WHEN 'oe_east' THEN 0 ELSE 1 END, 'r': row_id}})) AS Country
                  FROM src_customers GROUP BY 1),
won_suppliers AS (SELECT SupplierID, arg_min(Country, ({{'k': CASE source_db WHEN 'oe_east' THEN 0 ELSE 1 END, 'r': row_id}})) AS Country
                  FROM src_suppliers GROUP BY 1),
won_products AS (SELECT ProductID, arg_min(ProductName, ({{'k': CASE source_db WHEN 'oe_east' THEN 0 ELSE 1 END, 'r': row_id}})) AS ProductName
                 FROM prod_f WHERE NOT (r1 OR bad_category OR bad_supplier) GROUP BY 1)
SELECT 'dim_customers' AS dimension, CustomerID AS natural_key, 'Country' AS column_name, Country AS source_value,
       {_COUNTRY} AS warehouse_value FROM won_customers WHERE {_ALIAS}
UNION ALL SELECT 'dim_suppliers', CAST(SupplierID AS VARCHAR), 'Country', Country, {_COUNTRY} FROM won_suppliers WHERE {_ALIAS}
UNION ALL SELECT 'dim_products', CAST(w.ProductID AS VARCHAR), 'ProductName', w.ProductName, d.ProductName
FROM won_products w JOIN dim_products d ON d.ProductID = w.ProductID WHERE d.ProductName <> w.ProductName
"""

_PARTY = tuple(_PARTY_LENGTHS)
_COMPARED = {
    "customers": ("CustomerID", _PARTY),
    "suppliers": ("SupplierID", (*_PARTY, "HomePage")),
    "products": ("ProductID", ("ProductName", "SupplierID", "CategoryID", "QuantityPerUnit", "UnitPrice", "UnitsInStock",
                               "UnitsOnOrder", "ReorderLevel", "Discontinued")),
    "orders": ("OrderID", ("CustomerID", "EmployeeID", "OrderDate", "RequiredDate", "ShippedDate", "ShipVia", "Freight",
                           "ShipName", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode", "ShipCountry", "EnteredAt")),
}
CROSS_SOURCE_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, CAST(e.{key} AS VARCHAR) AS key_value, list_sort(list_filter([
    {', '.join(f"CASE WHEN e.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in columns)}], lambda x: x IS NOT NULL)) AS differing
    FROM src_{entity} e JOIN src_{entity} w ON e.{key} = w.{key} AND e.source_db = 'oe_east' AND w.source_db = 'oe_west'"""
    for entity, (key, columns) in _COMPARED.items())

POSTAL_SHAPE_PROFILE_SQL = f"""
SELECT country, shape, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (SELECT {_COUNTRY} AS country,
             regexp_replace(regexp_replace(rtrim(PostalCode), '\\p{{L}}', 'A', 'g'), '[0-9]', '9', 'g') AS shape
      FROM (SELECT Country, PostalCode FROM src_customers UNION ALL SELECT Country, PostalCode FROM src_suppliers)
      WHERE PostalCode IS NOT NULL)
GROUP BY 1, 2
"""

CUSTOMER_ORDER_HISTORY_SQL = "WITH " + _LOADS + """
SELECT c.CustomerID, min(t.Date) FILTER (WHERE f.OrderDateKey <> -1) AS first_order,
       max(t.Date) FILTER (WHERE f.OrderDateKey <> -1) AS last_order, count(DISTINCT f.OrderID) AS orders,
       CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue
FROM fact f JOIN dim_customers c ON c.CustomerKey = f.CustomerKey JOIN dim_time t ON t.TimeKey = f.OrderDateKey
GROUP BY 1
"""

FREIGHT_RATIO_BY_SHIPPER_SQL = "WITH " + _LOADS + """,
sold AS (SELECT OrderID, ShipperCompany, sum(TotalPrice) AS goods FROM fact GROUP BY 1, 2)
SELECT f.ShipperCompany, count(*) AS orders, CAST(sum(s.Freight) AS DECIMAL(38,4)) AS freight,
       CAST(sum(f.goods) AS DECIMAL(38,8)) AS goods,
       CASE WHEN sum(f.goods) <> 0 THEN CAST(sum(s.Freight) AS DOUBLE) / CAST(sum(f.goods) AS DOUBLE) END AS ratio
FROM sold f JOIN stage s ON s.OrderID = f.OrderID GROUP BY 1
"""

LINE_LOSS_BY_MONTH_SQL = "WITH " + _LOADS + """
SELECT strftime(o.OrderDate, '%Y-%m') AS order_month, l.disposition, count(*) AS lines
FROM lines l LEFT JOIN src_orders o ON o.source_db = l.source_db AND o.OrderID = l.OrderID GROUP BY 1, 2
"""

# Reference SQL per job name.
ORACLES = {
    "flagged_value_fix": FLAGGED_VALUE_FIX_SQL,
    "dq_log_reconcile": DQ_LOG_RECONCILE_SQL,
    "source_schema_validation": SOURCE_SCHEMA_VALIDATION_SQL,
    "source_key_check": SOURCE_KEY_CHECK_SQL,
    "audit_before_after": AUDIT_BEFORE_AFTER_SQL,
    "trace_flagged_keys": TRACE_FLAGGED_KEYS_SQL,
    "audit_fixes": AUDIT_FIXES_SQL,
    "cross_source_duplicate_keys": CROSS_SOURCE_DUPLICATE_KEYS_SQL,
    "postal_shape_profile": POSTAL_SHAPE_PROFILE_SQL,
    "customer_order_history": CUSTOMER_ORDER_HISTORY_SQL,
    "freight_ratio_by_shipper": FREIGHT_RATIO_BY_SHIPPER_SQL,
    "line_loss_by_month": LINE_LOSS_BY_MONTH_SQL,
}

"""Reference SQL (DuckDB dialect) for the jobs in ``starweave.jobs``.

Each constant states, in plain SQL over the source tables registered as
views under their own names, what one job returns.  They are written from the
definitions of the jobs, not from the Spark code, and the tests compare the
two.  Shared building blocks are common table expressions joined into each
statement.
"""

from __future__ import annotations

# Rule flags per source table, evaluated within each row's own source_db.
_FLAGS = """
prod_f AS (
  SELECT p.*,
    coalesce(p.UnitPrice IS NULL OR p.UnitPrice < 0, false) AS r1,
    (p.CategoryID IS NULL OR NOT EXISTS (SELECT 1 FROM src_categories c
        WHERE c.source_db = p.source_db AND c.CategoryID = p.CategoryID)) AS bad_category,
    (p.SupplierID IS NULL OR NOT EXISTS (SELECT 1 FROM src_suppliers s
        WHERE s.source_db = p.source_db AND s.SupplierID = p.SupplierID)) AS bad_supplier,
    coalesce(substr(p.ProductName, 1, 1) IN ('A', 'a', 'F', 'f', 'M', 'm'), false) AS r12
  FROM src_products p),
line_f AS (
  SELECT d.*,
    coalesce(d.Quantity IS NULL OR d.Quantity <= 0, true) AS r2,
    coalesce(CAST(d.Discount AS DOUBLE) > 0.5 AND d.UnitPrice > 300, false) AS r3,
    (d.ProductID IS NULL OR NOT EXISTS (SELECT 1 FROM src_products p
        WHERE p.source_db = d.source_db AND p.ProductID = d.ProductID)) AS r7
  FROM src_order_details d),
totals AS (
  SELECT source_db, OrderID, count(*) AS line_count,
    CAST(sum(CAST(Quantity AS DECIMAL(5,0)) * UnitPrice
             * (1 - CAST(round(CAST(Discount AS DOUBLE), 4) AS DECIMAL(5,4)))) AS DECIMAL(38,8)) AS lines_total
  FROM src_order_details GROUP BY source_db, OrderID),
ord_f AS (
  SELECT o.*, t.lines_total,
    (o.CustomerID IS NULL OR NOT EXISTS (SELECT 1 FROM src_customers c
        WHERE c.source_db = o.source_db AND upper(rtrim(c.CustomerID)) = upper(rtrim(o.CustomerID)))) AS bad_customer,
    (o.ShipAddress IS NULL AND o.ShipCity IS NULL) AS no_address,
    (o.ShipVia IS NULL OR NOT EXISTS (SELECT 1 FROM src_shippers s
        WHERE s.source_db = o.source_db AND s.ShipperID = o.ShipVia)) AS r9,
    coalesce(o.Freight > t.lines_total, false) AS r10,
    o.ShippedDate IS NULL AS r11
  FROM src_orders o LEFT JOIN totals t ON t.source_db = o.source_db AND t.OrderID = o.OrderID),
cust_f AS (
  SELECT c.*,
    coalesce(lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain'), false) AS r4,
    coalesce(PostalCode IS NOT NULL AND length(rtrim(PostalCode)) <> 5, false) AS r5
  FROM src_customers c),
sup_f AS (
  SELECT s.*,
    coalesce(lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain'), false) AS r4,
    coalesce(PostalCode IS NOT NULL AND length(rtrim(PostalCode)) <> 5, false) AS r5
  FROM src_suppliers s),
findings AS (
  SELECT source_db, 'products' AS table_name, row_id, 1 AS rule_no, 'reject' AS action FROM prod_f WHERE r1
  UNION ALL SELECT source_db, 'products', row_id, 6, 'reject' FROM prod_f WHERE bad_category OR bad_supplier
  UNION ALL SELECT source_db, 'products', row_id, 12, 'fix' FROM prod_f WHERE r12
  UNION ALL SELECT source_db, 'order_details', row_id, 2, 'reject' FROM line_f WHERE r2
  UNION ALL SELECT source_db, 'order_details', row_id, 3, 'allow' FROM line_f WHERE r3
  UNION ALL SELECT source_db, 'order_details', row_id, 7, 'reject' FROM line_f WHERE r7
  UNION ALL SELECT source_db, 'orders', row_id, 8, 'reject' FROM ord_f WHERE bad_customer OR no_address
  UNION ALL SELECT source_db, 'orders', row_id, 9, 'fix' FROM ord_f WHERE r9
  UNION ALL SELECT source_db, 'orders', row_id, 10, 'allow' FROM ord_f WHERE r10
  UNION ALL SELECT source_db, 'orders', row_id, 11, 'fix' FROM ord_f WHERE r11
  UNION ALL SELECT source_db, 'customers', row_id, 4, 'fix' FROM cust_f WHERE r4
  UNION ALL SELECT source_db, 'customers', row_id, 5, 'allow' FROM cust_f WHERE r5
  UNION ALL SELECT source_db, 'suppliers', row_id, 4, 'fix' FROM sup_f WHERE r4
  UNION ALL SELECT source_db, 'suppliers', row_id, 5, 'allow' FROM sup_f WHERE r5)
"""

_RANK = "CASE source_db WHEN 'oe_east' THEN 0 WHEN 'oe_west' THEN 1 ELSE 2 END"
_COUNTRY = ("CASE WHEN lower(rtrim(Country)) IN ('us', 'united states') THEN 'USA' "
            "WHEN lower(rtrim(Country)) IN ('united kingdom', 'britain') THEN 'UK' ELSE Country END")

# Dimensions, staging and resolved lines on top of the flags.
_LOADS = _FLAGS + f""",
dim_customers AS (
  SELECT row_number() OVER (ORDER BY CustomerID) AS CustomerKey, CustomerID, CompanyName, ContactName, ContactTitle,
         Address, City, Region, PostalCode, {_COUNTRY} AS Country, Phone, Fax
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY {_RANK}, row_id) AS rn FROM src_customers)
  WHERE rn = 1),
dim_suppliers AS (
  SELECT row_number() OVER (ORDER BY SupplierID) AS SupplierKey, SupplierID, CompanyName, ContactName, ContactTitle,
         Address, City, Region, PostalCode, {_COUNTRY} AS Country, Phone, Fax, HomePage
  FROM (SELECT *, row_number() OVER (PARTITION BY SupplierID ORDER BY {_RANK}, row_id) AS rn FROM src_suppliers)
  WHERE rn = 1),
cats AS (
  SELECT source_db, CategoryID, CategoryName, Description, Picture FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, CategoryID ORDER BY row_id) AS rn FROM src_categories)
  WHERE rn = 1),
dim_products AS (
  SELECT row_number() OVER (ORDER BY ProductID) AS ProductKey, ProductID,
         CASE WHEN r12 THEN replace(upper(ProductName), 'ẞ', 'SS') ELSE ProductName END AS ProductName,
         QuantityPerUnit, UnitPrice, UnitsInStock, UnitsOnOrder, ReorderLevel, Discontinued,
         CategoryName, Description, Picture
  FROM (SELECT p.*, c.CategoryName, c.Description, c.Picture,
               row_number() OVER (PARTITION BY p.ProductID ORDER BY
                 CASE p.source_db WHEN 'oe_east' THEN 0 WHEN 'oe_west' THEN 1 ELSE 2 END, p.row_id) AS rn
        FROM prod_f p JOIN cats c ON c.source_db = p.source_db AND c.CategoryID = p.CategoryID
        WHERE NOT (p.r1 OR p.bad_category OR p.bad_supplier))
  WHERE rn = 1),
stage AS (
  SELECT source_db, OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate,
         CASE WHEN r9 THEN 'Unitec' ELSE CAST(ShipVia AS VARCHAR) END AS ShipVia, Freight, ShipName, ShipAddress,
         ShipCity, ShipRegion, ShipPostalCode, ShipCountry, ShipVia AS ship_via_id, r9
  FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY {_RANK}, row_id) AS rn
        FROM ord_f WHERE NOT (bad_customer OR no_address))
  WHERE rn = 1),
ships AS (
  SELECT source_db, ShipperID, CompanyName, Phone FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, ShipperID ORDER BY row_id) AS rn FROM src_shippers)
  WHERE rn = 1),
cust_lookup AS (
  SELECT upper(rtrim(CustomerID)) AS code, arg_min(CustomerKey, CustomerID) AS CustomerKey
  FROM dim_customers GROUP BY 1),
staged AS (
  SELECT s.*, cl.CustomerKey,
    CASE WHEN CAST(s.OrderDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
         THEN CAST(CAST(s.OrderDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS OrderDateKey,
    CASE WHEN CAST(s.RequiredDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
         THEN CAST(CAST(s.RequiredDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS RequiredDateKey,
    CASE WHEN CAST(s.ShippedDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
         THEN CAST(CAST(s.ShippedDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS ShippedDateKey,
    CASE WHEN s.r9 THEN 'Unitec' ELSE sh.CompanyName END AS ShipperCompany,
    CASE WHEN s.r9 THEN NULL ELSE sh.Phone END AS ShipperPhone
  FROM stage s
  LEFT JOIN cust_lookup cl ON cl.code = upper(rtrim(s.CustomerID))
  LEFT JOIN ships sh ON sh.source_db = s.source_db AND sh.ShipperID = s.ship_via_id),
src_prod AS (
  SELECT source_db, ProductID, arg_min(SupplierID, row_id) AS SupplierID
  FROM src_products GROUP BY source_db, ProductID),
bad_orders AS (SELECT DISTINCT source_db, OrderID FROM line_f WHERE r2 OR r7),
lines AS (
  SELECT l.*, sp.ProductID IS NOT NULL AS in_source, dp.ProductKey, ds.SupplierKey,
    st.OrderID IS NOT NULL AS staged, st.CustomerKey, st.OrderDateKey, st.RequiredDateKey, st.ShippedDateKey,
    st.ShipperCompany, st.ShipperPhone,
    CASE WHEN l.r2 OR l.r7 THEN 'line_rejected'
         WHEN bo.OrderID IS NOT NULL AND NOT l.r3 THEN 'order_cascade'
         WHEN st.OrderID IS NULL THEN 'order_not_staged'
         WHEN st.CustomerKey IS NULL THEN 'no_customer'
         WHEN dp.ProductKey IS NULL OR sp.ProductID IS NULL THEN 'no_product'
         WHEN ds.SupplierKey IS NULL THEN 'no_supplier'
         ELSE 'loaded' END AS disposition
  FROM line_f l
  LEFT JOIN bad_orders bo ON bo.source_db = l.source_db AND bo.OrderID = l.OrderID
  LEFT JOIN staged st ON st.source_db = l.source_db AND st.OrderID = l.OrderID
  LEFT JOIN src_prod sp ON sp.source_db = l.source_db AND sp.ProductID = l.ProductID
  LEFT JOIN dim_products dp ON dp.ProductID = l.ProductID
  LEFT JOIN dim_suppliers ds ON ds.SupplierID = sp.SupplierID),
fact AS (
  SELECT source_db, row_id AS line_row_id, ProductKey, CustomerKey, SupplierKey, OrderDateKey, RequiredDateKey,
         ShippedDateKey, OrderID, UnitPrice, Quantity,
         CAST(round(CAST(Discount AS DOUBLE), 4) AS DECIMAL(5,4)) AS Discount,
         CAST(CAST(Quantity AS DECIMAL(5,0)) * UnitPrice
              * (1 - CAST(round(CAST(Discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS DECIMAL(32,8)) AS TotalPrice,
         ShipperCompany, ShipperPhone
  FROM lines WHERE disposition = 'loaded'),
dim_time AS (
  SELECT CAST(i AS INTEGER) AS TimeKey, CAST(DATE '1996-01-01' + CAST(i AS INTEGER) AS TIMESTAMP) AS Date,
         year(DATE '1996-01-01' + CAST(i AS INTEGER)) AS Year,
         quarter(DATE '1996-01-01' + CAST(i AS INTEGER)) AS QuarterOfYear
  FROM range(0, 1096) t(i)
  UNION ALL SELECT -1, TIMESTAMP '9999-12-31', 9999, 4)
"""

DQ_FINDINGS_BUILD_SQL = "WITH " + _FLAGS + " SELECT * FROM findings"

RULE_PRODUCT_PRICE_SQL = ("SELECT source_db, row_id, ProductID, UnitPrice FROM src_products "
                          "WHERE UnitPrice IS NULL OR UnitPrice < 0")

RULE_LINE_QUANTITY_SQL = ("SELECT source_db, row_id, OrderID, ProductID, Quantity FROM src_order_details "
                          "WHERE Quantity IS NULL OR Quantity <= 0")

RULE_HIGH_DISCOUNT_SQL = ("SELECT source_db, row_id, OrderID, ProductID, UnitPrice, Discount FROM src_order_details "
                          "WHERE Discount > 0.5 AND UnitPrice > 300")

RULE_PRODUCT_REFERENCES_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, ProductID, bad_category, bad_supplier "
                               "FROM prod_f WHERE bad_category OR bad_supplier")

RULE_LINE_PRODUCT_SQL = "WITH " + _FLAGS + " SELECT source_db, row_id, OrderID, ProductID FROM line_f WHERE r7"

RULE_ORDER_CUSTOMER_ADDRESS_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, OrderID, bad_customer, no_address "
                                   "FROM ord_f WHERE bad_customer OR no_address")

RULE_ORDER_SHIPPER_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, OrderID, ShipVia, "
                          "CASE WHEN ShipVia IS NULL THEN 'missing' ELSE 'unknown' END AS reason FROM ord_f WHERE r9")

RULE_FREIGHT_OVER_TOTAL_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, OrderID, Freight, lines_total "
                               "FROM ord_f WHERE r10")

RULE_MISSING_SHIP_DATE_SQL = "SELECT source_db, row_id, OrderID, OrderDate FROM src_orders WHERE ShippedDate IS NULL"

RULE_COUNTRY_ALIAS_SQL = """
SELECT 'customers' AS party, source_db, row_id, CustomerID AS natural_key, Country,
       CASE WHEN lower(rtrim(Country)) IN ('us', 'united states') THEN 'USA' ELSE 'UK' END AS canonical
FROM src_customers WHERE lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain')
UNION ALL
SELECT 'suppliers', source_db, row_id, CAST(SupplierID AS VARCHAR), Country,
       CASE WHEN lower(rtrim(Country)) IN ('us', 'united states') THEN 'USA' ELSE 'UK' END
FROM src_suppliers WHERE lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain')
"""

RULE_POSTAL_LENGTH_SQL = """
SELECT 'customers' AS party, source_db, row_id, CustomerID AS natural_key, PostalCode,
       CAST(length(rtrim(PostalCode)) AS INTEGER) AS code_length
FROM src_customers WHERE PostalCode IS NOT NULL AND length(rtrim(PostalCode)) <> 5
UNION ALL
SELECT 'suppliers', source_db, row_id, CAST(SupplierID AS VARCHAR), PostalCode,
       CAST(length(rtrim(PostalCode)) AS INTEGER)
FROM src_suppliers WHERE PostalCode IS NOT NULL AND length(rtrim(PostalCode)) <> 5
"""

ORDER_LINE_TOTALS_SQL = "WITH " + _FLAGS + " SELECT source_db, OrderID, line_count, lines_total FROM totals"

PRODUCT_REJECT_FILTER_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, ProductID FROM prod_f "
                             "WHERE NOT (r1 OR bad_category OR bad_supplier)")

ORDER_REJECT_WITH_OVERRIDE_SQL = ("WITH " + _FLAGS + " SELECT source_db, row_id, OrderID, "
                                  "(bad_customer OR no_address) AS readmitted FROM ord_f "
                                  "WHERE NOT (bad_customer OR no_address) OR r9 OR r10 OR r11")

LINE_CASCADE_REJECT_SQL = "WITH " + _FLAGS + """,
bad AS (SELECT DISTINCT source_db, OrderID FROM line_f WHERE r2 OR r7)
SELECT l.source_db, l.row_id, l.OrderID, l.ProductID, (b.OrderID IS NOT NULL AND l.r3) AS exempted
FROM line_f l LEFT JOIN bad b ON b.source_db = l.source_db AND b.OrderID = l.OrderID
WHERE NOT (l.r2 OR l.r7) AND (b.OrderID IS NULL OR l.r3)
"""

COUNTRY_STANDARDIZE_SQL = f"""
SELECT 'customers' AS party, source_db, row_id, Country AS country_before, {_COUNTRY} AS country_after
FROM src_customers
UNION ALL
SELECT 'suppliers', source_db, row_id, Country, {_COUNTRY} FROM src_suppliers
"""

PRODUCT_CATEGORY_JOIN_SQL = """
SELECT p.source_db, p.row_id, p.ProductID, p.CategoryID, c.CategoryName, c.Description
FROM src_products p JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_db, CategoryID ORDER BY row_id) AS rn
                 FROM src_categories) WHERE rn = 1) c
  ON c.source_db = p.source_db AND c.CategoryID = p.CategoryID
"""

ORDER_DATE_ROLES_SQL = """
SELECT source_db, row_id, OrderID,
  CASE WHEN CAST(OrderDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
       THEN CAST(CAST(OrderDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS OrderDateKey,
  CASE WHEN CAST(RequiredDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
       THEN CAST(CAST(RequiredDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS RequiredDateKey,
  CASE WHEN CAST(ShippedDate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'
       THEN CAST(CAST(ShippedDate AS DATE) - DATE '1996-01-01' AS INTEGER) ELSE -1 END AS ShippedDateKey
FROM src_orders
"""

DQ_LOG_NORMALIZE_SQL = """
SELECT DISTINCT lower(trim(source_db)) AS source_db,
  regexp_replace(lower(trim(replace(replace(trim(table_name), '[', ''), ']', ''))), '\\s+', '_', 'g') AS table_name,
  row_id, rule_no, lower(trim(action)) AS action
FROM dq_log
"""

CUSTOMER_DIMENSION_LOAD_SQL = "WITH " + _LOADS + " SELECT * FROM dim_customers"
SUPPLIER_DIMENSION_LOAD_SQL = "WITH " + _LOADS + " SELECT * FROM dim_suppliers"
PRODUCT_DIMENSION_LOAD_SQL = "WITH " + _LOADS + " SELECT * FROM dim_products"
ORDER_STAGING_LOAD_SQL = ("WITH " + _LOADS + " SELECT source_db, OrderID, CustomerID, EmployeeID, OrderDate, "
                          "RequiredDate, ShippedDate, ShipVia, Freight, ShipName, ShipAddress, ShipCity, ShipRegion, "
                          "ShipPostalCode, ShipCountry FROM stage")
FACT_ORDERS_LOAD_SQL = "WITH " + _LOADS + " SELECT * FROM fact"
EXPLAIN_FACT_LOSSES_SQL = "WITH " + _LOADS + " SELECT source_db, row_id, OrderID, ProductID, disposition FROM lines"

REVENUE_BY_CATEGORY_YEAR_SQL = "WITH " + _LOADS + """
SELECT p.CategoryName, t.Year AS order_year, CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue,
       count(*) AS line_count
FROM fact f JOIN dim_products p ON p.ProductKey = f.ProductKey JOIN dim_time t ON t.TimeKey = f.OrderDateKey
GROUP BY 1, 2
"""

REVENUE_BY_COUNTRY_QUARTER_SQL = "WITH " + _LOADS + """
SELECT c.Country, t.Year AS order_year, CAST(t.QuarterOfYear AS SMALLINT) AS quarter,
       CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue, count(DISTINCT f.OrderID) AS orders
FROM fact f JOIN dim_customers c ON c.CustomerKey = f.CustomerKey JOIN dim_time t ON t.TimeKey = f.OrderDateKey
GROUP BY 1, 2, 3
"""

SUPPLIER_REVENUE_SHARE_SQL = "WITH " + _LOADS + """
SELECT s.SupplierID, s.CompanyName, CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue,
       CAST(sum(f.TotalPrice) AS DOUBLE) / (SELECT CAST(sum(TotalPrice) AS DOUBLE) FROM fact) AS share
FROM fact f JOIN dim_suppliers s ON s.SupplierKey = f.SupplierKey
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + _LOADS + """,
per AS (
  SELECT t.Year AS order_year, p.ProductID, p.ProductName, CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue
  FROM fact f JOIN dim_products p ON p.ProductKey = f.ProductKey JOIN dim_time t ON t.TimeKey = f.OrderDateKey
  WHERE f.OrderDateKey <> -1 GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
WHERE rank <= 10
"""

EMPLOYEE_SALES_RANKING_SQL = "WITH " + _LOADS + """,
per AS (
  SELECT s.EmployeeID, count(DISTINCT f.OrderID) AS orders, CAST(sum(f.TotalPrice) AS DECIMAL(38,8)) AS revenue
  FROM fact f JOIN stage s ON s.OrderID = f.OrderID GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per
"""

OPEN_ORDER_BACKLOG_SQL = "WITH " + _LOADS + """,
val AS (SELECT source_db, OrderID, sum(TotalPrice) AS v FROM fact GROUP BY 1, 2)
SELECT s.ShipVia, count(*) AS open_orders, CAST(coalesce(sum(v.v), 0) AS DECIMAL(38,8)) AS open_value,
       min(s.OrderDate) AS oldest_order
FROM stage s LEFT JOIN val v ON v.source_db = s.source_db AND v.OrderID = s.OrderID
WHERE s.ShippedDate IS NULL GROUP BY 1
"""

SHIPPER_ON_TIME_RATE_SQL = "WITH " + _LOADS + """
SELECT ShipperCompany AS carrier, count(*) AS orders, count(ShippedDate) AS shipped,
  count(*) FILTER (WHERE CAST(ShippedDate AS DATE) <= CAST(RequiredDate AS DATE)) AS on_time,
  CASE WHEN count(ShippedDate) > 0 THEN
    CAST(count(*) FILTER (WHERE CAST(ShippedDate AS DATE) <= CAST(RequiredDate AS DATE)) AS DOUBLE)
    / count(ShippedDate) END AS on_time_rate
FROM staged GROUP BY 1
"""

DQ_FINDINGS_SUMMARY_SQL = "WITH " + _FLAGS + """,
counts AS (
  SELECT source_db, 'customers' AS table_name, count(*) AS table_rows FROM src_customers GROUP BY 1
  UNION ALL SELECT source_db, 'suppliers', count(*) FROM src_suppliers GROUP BY 1
  UNION ALL SELECT source_db, 'products', count(*) FROM src_products GROUP BY 1
  UNION ALL SELECT source_db, 'orders', count(*) FROM src_orders GROUP BY 1
  UNION ALL SELECT source_db, 'order_details', count(*) FROM src_order_details GROUP BY 1)
SELECT f.source_db, f.table_name, f.rule_no, f.action, count(*) AS findings, c.table_rows
FROM findings f LEFT JOIN counts c ON c.source_db = f.source_db AND c.table_name = f.table_name
GROUP BY 1, 2, 3, 4, 6
"""

RECONCILE_COUNTS_SQL = "WITH " + _LOADS + """,
src AS (
  SELECT 'customers' AS source_table, 'dim_customers' AS target_table, source_db FROM src_customers
  UNION ALL SELECT 'suppliers', 'dim_suppliers', source_db FROM src_suppliers
  UNION ALL SELECT 'products', 'dim_products', source_db FROM src_products
  UNION ALL SELECT 'orders', 'stage_orders', source_db FROM src_orders
  UNION ALL SELECT 'order_details', 'fact_orders', source_db FROM src_order_details),
tgt AS (
  SELECT 'customers' AS source_table, count(*) AS target_rows FROM dim_customers
  UNION ALL SELECT 'suppliers', count(*) FROM dim_suppliers
  UNION ALL SELECT 'products', count(*) FROM dim_products
  UNION ALL SELECT 'orders', count(*) FROM stage
  UNION ALL SELECT 'order_details', count(*) FROM fact)
SELECT s.source_table, s.target_table, count(*) FILTER (WHERE source_db = 'oe_east') AS rows_oe_east,
       count(*) FILTER (WHERE source_db = 'oe_west') AS rows_oe_west, t.target_rows
FROM src s JOIN tgt t ON t.source_table = s.source_table GROUP BY 1, 2, 5
"""

# Source rows flagged by the supplied log, and what the original script makes of them.
_AS_WRITTEN = "logged AS (" + DQ_LOG_NORMALIZE_SQL + """),
found AS (
  SELECT DISTINCT source_db, table_name, row_id, rule_no FROM logged
  WHERE (rule_no IN (1, 2, 6, 7, 8) AND action = 'reject') OR (rule_no IN (3, 5, 10) AND action = 'allow')
     OR (rule_no IN (4, 9, 11, 12) AND action = 'fix')),
party_source AS (
  SELECT 'customers' AS party, source_db, row_id, CustomerID AS natural_key, Country FROM src_customers
  UNION ALL SELECT 'suppliers', source_db, row_id, CAST(SupplierID AS VARCHAR), Country FROM src_suppliers),
party_flagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM found f WHERE f.table_name = p.party AND f.source_db = p.source_db
                      AND f.row_id = p.row_id AND f.rule_no = 4) AS r4,
         EXISTS (SELECT 1 FROM found f WHERE f.table_name = p.party AND f.source_db = p.source_db
                 AND f.row_id = p.row_id AND f.rule_no = 5) AS r5
  FROM party_source p),
parties AS (
  SELECT party, source_db, row_id, natural_key, CASE WHEN lower(rtrim(Country)) IN ('us', 'united states')
         THEN 'USA' ELSE 'UK' END AS Country
  FROM party_flagged WHERE (r4 OR r5) AND lower(rtrim(Country)) IN ('us', 'united states', 'united kingdom', 'britain')
  UNION ALL SELECT party, source_db, row_id, natural_key, Country FROM party_flagged WHERE NOT r4),
line_rules AS (
  SELECT l.*, coalesce(list_contains(r.rules, 2) OR list_contains(r.rules, 7), false) AS rejected,
         coalesce(list_contains(r.rules, 3), false) AS exempt
  FROM src_order_details l LEFT JOIN (SELECT source_db, row_id, list(rule_no) AS rules FROM found
    WHERE table_name = 'order_details' GROUP BY 1, 2) r ON r.source_db = l.source_db AND r.row_id = l.row_id),
order_rules AS (
  SELECT o.*, r.rules IS NULL OR NOT list_contains(r.rules, 8) OR list_has_any(r.rules, [9, 10, 11]) AS accepted
  FROM src_orders o LEFT JOIN (SELECT source_db, row_id, list(rule_no) AS rules FROM found
    WHERE table_name = 'orders' GROUP BY 1, 2) r ON r.source_db = o.source_db AND r.row_id = o.row_id),
staged_original AS (
  SELECT OrderID, arg_min(coalesce(ShippedDate, TIMESTAMP '2017-10-27'), source_db) AS ShippedDate
  FROM order_rules WHERE accepted GROUP BY 1),
usable_products AS (
  SELECT DISTINCT p.ProductID FROM src_products p
  JOIN src_categories c ON c.source_db = p.source_db AND c.CategoryID = p.CategoryID
  WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.table_name = 'products' AND f.source_db = p.source_db
                    AND f.row_id = p.row_id AND f.rule_no IN (1, 6))),
customer_rows AS (SELECT upper(rtrim(natural_key)) AS code, count(*) AS n FROM parties WHERE party = 'customers' GROUP BY 1),
supplier_rows AS (SELECT natural_key AS code, count(*) AS n FROM parties WHERE party = 'suppliers' GROUP BY 1),
days AS (SELECT unnest(generate_series(TIMESTAMP '1996-01-01', TIMESTAMP '1998-12-31', INTERVAL 1 DAY)) AS day
         UNION ALL SELECT TIMESTAMP '9999-12-31'),
original_lines AS (
  SELECT l.source_db, l.row_id, l.OrderID, l.ProductID, c.n * s.n AS pairs,
    CASE WHEN l.rejected AND NOT l.exempt THEN 'line_rejected'
         WHEN NOT l.exempt AND EXISTS (SELECT 1 FROM line_rules x WHERE x.rejected AND x.source_db = l.source_db
                                       AND x.OrderID = l.OrderID) THEN 'order_cascade'
         WHEN o.OrderID IS NULL OR st.OrderID IS NULL THEN 'order_not_staged'
         WHEN c.n IS NULL THEN 'no_customer'
         WHEN p.ProductID IS NULL OR l.ProductID NOT IN (SELECT ProductID FROM usable_products) THEN 'no_product'
         WHEN s.n IS NULL OR NOT EXISTS (SELECT 1 FROM src_suppliers x WHERE x.source_db = l.source_db
                                         AND x.SupplierID = p.SupplierID) THEN 'no_supplier'
         WHEN NOT EXISTS (SELECT 1 FROM src_shippers x WHERE x.source_db = l.source_db AND x.ShipperID = o.ShipVia)
           THEN 'no_shipper'
         WHEN od.day IS NULL OR rd.day IS NULL OR sd.day IS NULL THEN 'no_date'
         ELSE 'loaded' END AS as_written
  FROM line_rules l
  LEFT JOIN src_orders o ON o.source_db = l.source_db AND o.OrderID = l.OrderID
  LEFT JOIN staged_original st ON st.OrderID = l.OrderID
  LEFT JOIN src_products p ON p.source_db = l.source_db AND p.ProductID = l.ProductID
  LEFT JOIN customer_rows c ON c.code = upper(rtrim(o.CustomerID))
  LEFT JOIN supplier_rows s ON s.code = CAST(p.SupplierID AS VARCHAR)
  LEFT JOIN days od ON od.day = o.OrderDate LEFT JOIN days rd ON rd.day = o.RequiredDate
  LEFT JOIN days sd ON sd.day = st.ShippedDate)
"""
AS_WRITTEN_PARTY_DIMENSIONS_SQL = "WITH " + _AS_WRITTEN + " SELECT * FROM parties"
AS_WRITTEN_LINE_DISPOSITIONS_SQL = "WITH " + _AS_WRITTEN + ", " + _LOADS + """
SELECT o.source_db, o.row_id, o.OrderID, o.ProductID, o.as_written, l.disposition AS conformed,
       CASE WHEN o.as_written = 'loaded' THEN o.pairs ELSE 0 END AS fact_rows
FROM original_lines o JOIN lines l ON l.source_db = o.source_db AND l.row_id = o.row_id
"""

SALES_MART_SQL = "WITH " + _LOADS + """
SELECT f.source_db, f.line_row_id, f.OrderID,
       CASE WHEN f.OrderDateKey >= 0 THEN DATE '1996-01-01' + f.OrderDateKey END AS OrderDate,
       CASE WHEN f.RequiredDateKey >= 0 THEN DATE '1996-01-01' + f.RequiredDateKey END AS RequiredDate,
       CASE WHEN f.ShippedDateKey >= 0 THEN DATE '1996-01-01' + f.ShippedDateKey END AS ShippedDate,
       p.ProductID, p.ProductName, p.CategoryName, c.CustomerID, c.CompanyName AS CustomerName, c.City AS CustomerCity,
       c.Country AS CustomerCountry, s.SupplierID, s.CompanyName AS SupplierName, s.Country AS SupplierCountry,
       f.ShipperCompany, f.UnitPrice, f.Quantity, f.Discount, f.TotalPrice
FROM fact f JOIN dim_products p USING (ProductKey) JOIN dim_customers c USING (CustomerKey)
JOIN dim_suppliers s USING (SupplierKey)
"""


def _sales_by(time: str, databases: str) -> str:
    """The sales table made from what some databases had entered before a time."""
    parts = {t: "true" for t in ("src_customers", "src_suppliers", "src_categories", "src_shippers", "src_products")} | {
        "src_orders": f"EnteredAt < TIMESTAMP '{time}'",
        "src_order_details": f"row_id IN (SELECT row_id FROM src_line_entries WHERE EnteredAt < TIMESTAMP '{time}')"}
    tables = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE source_db IN ({databases}) AND {test})" for t, test in parts.items())
    return f"WITH {tables}, " + SALES_MART_SQL.removeprefix("WITH ")


INCREMENTAL_SALES_MART_SQL = f"""
WITH first AS ({_sales_by("1998-07-01", "'oe_west'")}), second AS ({_sales_by("1998-07-01", "'oe_east', 'oe_west'")}),
third AS ({SALES_MART_SQL})
SELECT third.*, CASE WHEN third IS DISTINCT FROM second THEN 3 WHEN second IS DISTINCT FROM first THEN 2 ELSE 1 END AS changed_in_load
FROM third LEFT JOIN second ON second.line_row_id = third.line_row_id LEFT JOIN first ON first.line_row_id = third.line_row_id
"""


def _loads_with_rejecting(rule: int) -> str:
    """The loads with one more rule rejecting the rows it flags."""
    parties = [(f"row_id) AS rn FROM {table})", f"row_id) AS rn FROM {flagged} WHERE NOT r{rule})")
               for table, flagged in (("src_customers", "cust_f"), ("src_suppliers", "sup_f"))]
    swaps = {
        3: [("coalesce(d.Quantity IS NULL OR d.Quantity <= 0, true) AS r2",
             "coalesce(d.Quantity IS NULL OR d.Quantity <= 0 OR (d.Discount > 0.5 AND d.UnitPrice > 300), false) AS r2")],
        4: parties,
        5: parties,
        12: [("WHERE NOT (p.r1 OR p.bad_category OR p.bad_supplier)", "WHERE NOT (p.r1 OR p.bad_category OR p.bad_supplier OR p.r12)")],
    }
    text = _LOADS
    for old, changed in swaps.get(rule, [("FROM ord_f WHERE NOT (bad_customer OR no_address)",
                                          f"FROM ord_f WHERE NOT (bad_customer OR no_address OR r{rule})")]):
        assert old in text
        text = text.replace(old, changed)
    return text


RULE_REJECTION_TRIAL_SQL = " UNION ALL ".join(f"""
SELECT {rule} AS rule_no, (WITH {_FLAGS} SELECT count(*) FROM findings WHERE rule_no = {rule}) AS findings,
       count(*) FILTER (WHERE b.line_row_id IS NULL) AS lines_lost,
       count(*) FILTER (WHERE a.line_row_id IS NULL) AS lines_gained,
       CAST(coalesce(sum(b.TotalPrice), 0) - coalesce(sum(a.TotalPrice), 0) AS DECIMAL(38,8)) AS revenue_change
FROM (WITH {_LOADS} SELECT * FROM fact) a
FULL JOIN (WITH {_loads_with_rejecting(rule)} SELECT * FROM fact) b ON a.line_row_id = b.line_row_id AND a.source_db = b.source_db"""
    for rule in (3, 4, 5, 9, 10, 11, 12))

LATE_LINE_REPORT_SQL = """
SELECT l.source_db, CAST(e.EnteredAt AS DATE) AS entry_date,
       CAST(floor((epoch_us(e.EnteredAt) - epoch_us(o.OrderDate)) / 86400000000) AS INTEGER) AS delay_days,
       count(*) AS lines,
       CAST(sum(CAST(l.Quantity AS DECIMAL(5,0)) * l.UnitPrice
                * (1 - CAST(round(CAST(l.Discount AS DOUBLE), 4) AS DECIMAL(5,4)))) AS DECIMAL(38,8)) AS line_value
FROM src_order_details l
LEFT JOIN (SELECT source_db, row_id, min(EnteredAt) AS EnteredAt FROM src_line_entries GROUP BY 1, 2) e
  ON e.source_db = l.source_db AND e.row_id = l.row_id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_db, OrderID ORDER BY row_id) AS rn FROM src_orders)
           WHERE rn = 1) o ON o.source_db = l.source_db AND o.OrderID = l.OrderID
GROUP BY 1, 2, 3
"""

DAILY_REVENUE_LATE_CUTOFF_SQL = "WITH " + _LOADS + """
SELECT CAST(o.OrderDate AS DATE) AS order_date,
       CAST(coalesce(sum(f.TotalPrice) FILTER (WHERE NOT o.late), 0) AS DECIMAL(38,8)) AS revenue,
       count(*) FILTER (WHERE NOT o.late) AS lines, count(*) FILTER (WHERE o.late) AS late_lines
FROM fact f LEFT JOIN (SELECT *, coalesce(EnteredAt > OrderDate + INTERVAL 30 DAY, false) AS late FROM src_orders) o
  ON o.source_db = f.source_db AND o.OrderID = f.OrderID
GROUP BY 1
"""

# Reference SQL per job name, for the jobs whose result SQL states exactly.
ORACLES = {
    "dq_findings_build": DQ_FINDINGS_BUILD_SQL,
    "rule_product_price": RULE_PRODUCT_PRICE_SQL,
    "rule_line_quantity": RULE_LINE_QUANTITY_SQL,
    "rule_high_discount": RULE_HIGH_DISCOUNT_SQL,
    "rule_country_alias": RULE_COUNTRY_ALIAS_SQL,
    "rule_postal_length": RULE_POSTAL_LENGTH_SQL,
    "rule_product_references": RULE_PRODUCT_REFERENCES_SQL,
    "rule_line_product": RULE_LINE_PRODUCT_SQL,
    "rule_order_customer_address": RULE_ORDER_CUSTOMER_ADDRESS_SQL,
    "rule_order_shipper": RULE_ORDER_SHIPPER_SQL,
    "rule_freight_over_total": RULE_FREIGHT_OVER_TOTAL_SQL,
    "rule_missing_ship_date": RULE_MISSING_SHIP_DATE_SQL,
    "order_line_totals": ORDER_LINE_TOTALS_SQL,
    "product_reject_filter": PRODUCT_REJECT_FILTER_SQL,
    "order_reject_with_override": ORDER_REJECT_WITH_OVERRIDE_SQL,
    "line_cascade_reject": LINE_CASCADE_REJECT_SQL,
    "country_standardize": COUNTRY_STANDARDIZE_SQL,
    "product_category_join": PRODUCT_CATEGORY_JOIN_SQL,
    "order_date_roles": ORDER_DATE_ROLES_SQL,
    "dq_log_normalize": DQ_LOG_NORMALIZE_SQL,
    "customer_dimension_load": CUSTOMER_DIMENSION_LOAD_SQL,
    "supplier_dimension_load": SUPPLIER_DIMENSION_LOAD_SQL,
    "product_dimension_load": PRODUCT_DIMENSION_LOAD_SQL,
    "order_staging_load": ORDER_STAGING_LOAD_SQL,
    "fact_orders_load": FACT_ORDERS_LOAD_SQL,
    "warehouse_full_load": FACT_ORDERS_LOAD_SQL,
    "explain_fact_losses": EXPLAIN_FACT_LOSSES_SQL,
    "revenue_by_category_year": REVENUE_BY_CATEGORY_YEAR_SQL,
    "revenue_by_country_quarter": REVENUE_BY_COUNTRY_QUARTER_SQL,
    "supplier_revenue_share": SUPPLIER_REVENUE_SHARE_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "employee_sales_ranking": EMPLOYEE_SALES_RANKING_SQL,
    "open_order_backlog": OPEN_ORDER_BACKLOG_SQL,
    "shipper_on_time_rate": SHIPPER_ON_TIME_RATE_SQL,
    "dq_findings_summary": DQ_FINDINGS_SUMMARY_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "as_written_party_dimensions": AS_WRITTEN_PARTY_DIMENSIONS_SQL,
    "as_written_line_dispositions": AS_WRITTEN_LINE_DISPOSITIONS_SQL,
    "sales_mart_from_warehouse": SALES_MART_SQL,
    "incremental_sales_mart": INCREMENTAL_SALES_MART_SQL,
    "rule_rejection_trial": RULE_REJECTION_TRIAL_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "daily_revenue_late_cutoff": DAILY_REVENUE_LATE_CUTOFF_SQL,
}

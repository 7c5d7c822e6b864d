"""Clusters, estimates, samples and lineage checks against exact results."""

from collections import Counter, defaultdict

from compare import duckdb_rows

from starweave import jobs
from starweave import reference_sql as R
from starweave.plans.warehouse import published_warehouse
from starweave.plans.audits import audit_dimension_lineage
from starweave.plans.profiles import freight_anomaly_model
from starweave.sources.tables import read_sources


def test_clusters_equal_a_plain_union_of_links(spark, odd_dir):
    rows = duckdb_rows(odd_dir, "SELECT row_id, CustomerID, Phone, CompanyName, City FROM src_customers")[1]
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = defaultdict(list)
    for row_id, code, phone, company, city in rows:
        digits = "".join(c for c in phone or "" if c in "0123456789")
        groups["code", (code or "").rstrip(" ").upper() if code is not None else row_id].append(row_id)
        if len(digits) >= 7:
            groups["phone", digits].append(row_id)
        if company is not None and city is not None:
            groups["name", company.strip(" ").lower(), city.strip(" ").lower()].append(row_id)
    for members in groups.values():
        for m in members:
            a, b = sorted((root(members[0]), root(m)))
            parent[b] = a
    sizes = Counter(root(r[0]) for r in rows)
    got = Counter(map(tuple, jobs.customer_identity_clusters(spark, odd_dir).collect()))
    assert got == Counter((r[0], root(r[0]), sizes[root(r[0])]) for r in rows)


def test_estimates_stay_within_their_errors(spark, tiny_dir):
    exact = dict(duckdb_rows(tiny_dir, """SELECT lower(trim(ShipCountry)), count(DISTINCT upper(rtrim(CustomerID)))
        FROM src_orders WHERE CustomerID IS NOT NULL GROUP BY 1""")[1])
    got = dict(map(tuple, jobs.approx_distinct_customers_by_country(spark, tiny_dir).collect()))
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= (2 if n < 40 else 0.05 * n) for c, n in exact.items())

    values = sorted(v for v, in duckdb_rows(tiny_dir, """SELECT CAST(Quantity AS DECIMAL(5,0)) * UnitPrice
        * (1 - CAST(round(CAST(Discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS v FROM src_order_details
        WHERE Quantity > 0 AND UnitPrice IS NOT NULL AND Discount IS NOT NULL""")[1])
    for q, value in jobs.approx_line_value_quantiles(spark, tiny_dir).collect():
        ranks = [i for i, v in enumerate(values, 1) if v == value]
        assert ranks and min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1

    lines = dict(duckdb_rows(tiny_dir, "SELECT ProductID, count(*) FROM src_order_details WHERE ProductID IS NOT NULL GROUP BY 1")[1])
    total = sum(lines.values())
    hitters = dict(map(tuple, jobs.approx_heavy_hitter_products(spark, tiny_dir).collect()))
    assert {p for p, n in lines.items() if n >= 0.01 * total} <= set(hitters)
    assert all(lines[p] >= 0.009 * total and abs(lines[p] - n) <= 0.001 * total for p, n in hitters.items())


def test_review_sample_holds_only_findings(spark, tiny_dir):
    findings = Counter(duckdb_rows(tiny_dir, R.DQ_FINDINGS_BUILD_SQL)[1])
    sample = [tuple(r) for r in jobs.dq_findings_review_sample(spark, tiny_dir).collect()]
    assert not Counter(sample) - findings
    group = lambda rows: Counter((r[1], r[3]) for r in rows)
    assert group(sample) == {g: min(25, n) for g, n in group(findings.elements()).items()}


def test_lineage_audit_names_values_without_a_source(spark, tiny_dir):
    sources = read_sources(spark, tiny_dir)
    tables = dict(jobs._published_tables(spark, tiny_dir, sources))
    products, suppliers = tables["dim_products"], tables["dim_suppliers"]
    made_up = {"ProductID": "-7L", "CategoryName": "'No such category'", "SupplierID": "-8L"}
    one = lambda df: df.limit(1).selectExpr(*[f"{made_up[c]} AS {c}" if c in made_up else c for c in df.columns])
    assert audit_dimension_lineage(sources, published_warehouse(sources, tables)).count() == 0
    tables |= {"dim_products": products.unionAll(one(products)), "dim_suppliers": suppliers.unionAll(one(suppliers))}
    found = {tuple(r) for r in audit_dimension_lineage(sources, published_warehouse(sources, tables)).collect()}
    assert found == {("dim_products", "ProductID", "-7"), ("dim_products", "CategoryName", "No such category"),
                     ("dim_suppliers", "SupplierID", "-8")}


def test_freight_far_from_usual_is_flagged(spark):
    """Made-up orders: carrier 1 charges about a tenth of the goods' value, carrier 2 about half of it."""
    orders, lines = [], []
    for i in range(600):
        carrier = 1 + i % 2
        value = 100 + i % 37 * 10
        usual = value * (0.1 if carrier == 1 else 0.5) * (0.9 + i * 7 % 21 / 100)
        freight = {100: usual * 30, 201: usual / 30, 302: 0.0, 403: None}.get(i, usual)
        orders.append(("a", f"o{i}", i, carrier if i != 504 else 9, " Peru" if i % 3 else "PERU ", freight))
        if i != 505:
            lines.append(("a", f"l{i}", i, 1, value, 1, 0.0))
    orders.append(("a", "none", None, None, None, 5.0))
    made = lambda rows, schema: spark.createDataFrame(rows, schema)
    orders = made(orders, "source_db string, row_id string, OrderID long, ShipVia long, ShipCountry string, Freight double")
    lines = made(lines, "source_db string, row_id string, OrderID long, ProductID long, UnitPrice long, Quantity int, Discount double")
    shippers = made([("a", "s1", 1, "One", ""), ("a", "s2", 2, "Two", "")],
                    "source_db string, row_id string, ShipperID long, CompanyName string, Phone string")
    got = {r.row_id: r for r in freight_anomaly_model(
        orders.withColumn("Freight", orders.Freight.cast("decimal(19,4)")),
        lines.withColumn("UnitPrice", lines.UnitPrice.cast("decimal(19,4)")).withColumn("Quantity", lines.Quantity.cast("short")),
        shippers).collect()}
    assert len(got) == 601 and {k for k, r in got.items() if r.is_anomaly} == {"o100", "o201"}
    assert got["o100"].score > 3.5 and got["o201"].score < -3.5 and got["none"].score is None
    assert all(abs(float(r.expected_freight) / float(r.goods_value) - (0.1 if r.carrier == "One" else 0.5)) < 0.03
               for r in got.values() if r.carrier in ("One", "Two") and r.goods_value is not None)

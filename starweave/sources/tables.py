"""Declared source schemas and validated reads.

Each source table stacks the rows of every order-entry database, tagged with
``source_db``; ``row_id`` is the row's locator in its database and is what the
findings log points at.  Reads use the declared schema below: a file whose
column has another type fails the read before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source databases in order of precedence: where one copy of a key must win,
# the copy from the earlier database wins.
SOURCE_ORDER = ("oe_east", "oe_west")

_S = T.StringType()
_L = T.LongType()
_MONEY = T.DecimalType(19, 4)
_TS = T.TimestampNTZType()
_SHORT = T.ShortType()

_PARTY_COLUMNS = [
    ("CompanyName", _S, 40),
    ("ContactName", _S, 30),
    ("ContactTitle", _S, 30),
    ("Address", _S, 60),
    ("City", _S, 15),
    ("Region", _S, 15),
    ("PostalCode", _S, 10),
    ("Country", _S, 15),
    ("Phone", _S, 24),
    ("Fax", _S, 24),
]

# table -> [(column, type, declared text length or None)], after row_id and source_db.
_DECLARED = {
    "src_customers": [("CustomerID", _S, 5)] + _PARTY_COLUMNS,
    "src_suppliers": [("SupplierID", _L, None)] + _PARTY_COLUMNS + [("HomePage", _S, None)],
    "src_categories": [
        ("CategoryID", _L, None),
        ("CategoryName", _S, 15),
        ("Description", _S, None),
        ("Picture", T.BinaryType(), None),
    ],
    "src_shippers": [("ShipperID", _L, None), ("CompanyName", _S, 40), ("Phone", _S, 24)],
    "src_products": [
        ("ProductID", _L, None),
        ("ProductName", _S, 40),
        ("SupplierID", _L, None),
        ("CategoryID", _L, None),
        ("QuantityPerUnit", _S, 20),
        ("UnitPrice", _MONEY, None),
        ("UnitsInStock", _SHORT, None),
        ("UnitsOnOrder", _SHORT, None),
        ("ReorderLevel", _SHORT, None),
        ("Discontinued", T.BooleanType(), None),
    ],
    "src_orders": [
        ("OrderID", _L, None),
        ("CustomerID", _S, None),
        ("EmployeeID", _L, None),
        ("OrderDate", _TS, None),
        ("RequiredDate", _TS, None),
        ("ShippedDate", _TS, None),
        ("ShipVia", _L, None),
        ("Freight", _MONEY, None),
        ("ShipName", _S, 40),
        ("ShipAddress", _S, 60),
        ("ShipCity", _S, 15),
        ("ShipRegion", _S, 15),
        ("ShipPostalCode", _S, 10),
        ("ShipCountry", _S, 15),
        ("EnteredAt", _TS, None),
    ],
    "src_order_details": [
        ("OrderID", _L, None),
        ("ProductID", _L, None),
        ("UnitPrice", _MONEY, None),
        ("Quantity", _SHORT, None),
        ("Discount", T.FloatType(), None),
    ],
}

SOURCE_TABLES = tuple(_DECLARED)

# Short entity names used in the findings log and reports.
ENTITY_OF_TABLE = {
    "src_customers": "customers",
    "src_suppliers": "suppliers",
    "src_categories": "categories",
    "src_shippers": "shippers",
    "src_products": "products",
    "src_orders": "orders",
    "src_order_details": "order_details",
}

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_db", _S),
        T.StructField("table_name", _S),
        T.StructField("row_id", _S),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("action", _S),
    ]
)


def source_schema(table: str) -> T.StructType:
    """The declared schema of one source table, locator columns first."""
    fields = [T.StructField("row_id", _S, False), T.StructField("source_db", _S, False)]
    for name, dtype, length in _DECLARED[table]:
        meta = {"declared_length": length} if length is not None else {}
        fields.append(T.StructField(name, dtype, True, meta))
    return T.StructType(fields)


def declared_lengths(table: str) -> dict[str, int]:
    """Text columns of a table that carry a declared maximum length."""
    return {name: n for name, _, n in _DECLARED[table] if n is not None}


class SchemaMismatch(ValueError):
    """A source file does not carry the declared column types."""


def _check_schema(table: str, actual: T.StructType) -> None:
    declared = source_schema(table)
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"{f.name} is missing")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_source(spark: SparkSession, source_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one stacked source table with its declared schema.

    The file's own schema is compared with the declaration first (a footer
    read, no data scan); a missing column or another type raises
    ``SchemaMismatch``.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if validate:
        _check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(source_schema(table)).parquet(path)


def read_findings_log(spark: SparkSession, source_dir: str, name: str = "dq_log") -> DataFrame:
    """Read a findings log delivered by an upstream checker, as stored."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(LOG_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The stacked source tables of all databases."""

    customers: DataFrame
    suppliers: DataFrame
    categories: DataFrame
    shippers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    #: Names the part of the input that these rows are, where they are not all of it.
    scope: str = ""
    #: The tables as they were read, where these rows are made from them by joins.
    files: "Sources | None" = None

    def only(self, *databases: str) -> "Sources":
        """The rows of some databases."""
        tables = {k: getattr(self, k).where(F.col("source_db").isin(*databases))
                  for k in self.__dataclass_fields__ if k not in ("scope", "files")}
        return Sources(**tables, files=self.files, scope=" ".join(sorted(databases)))

    def table(self, name: str) -> DataFrame:
        return {
            "src_customers": self.customers,
            "src_suppliers": self.suppliers,
            "src_categories": self.categories,
            "src_shippers": self.shippers,
            "src_products": self.products,
            "src_orders": self.orders,
            "src_order_details": self.lines,
        }[name]

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(tables)
        return Sources(**values)


def read_sources(spark: SparkSession, source_dir: str, validate: bool = True) -> Sources:
    """Read all seven source tables from one folder."""

    def r(t: str) -> DataFrame:
        return read_source(spark, source_dir, t, validate)

    return Sources(
        customers=r("src_customers"),
        suppliers=r("src_suppliers"),
        categories=r("src_categories"),
        shippers=r("src_shippers"),
        products=r("src_products"),
        orders=r("src_orders"),
        lines=r("src_order_details"),
    )

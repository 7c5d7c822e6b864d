"""Data-quality rules that a caller declares, beside the built-in ones.

A rule is plain data: a number, the table and column it checks, the kind of check with its
parameters, and an action.  ``DeclaredRules`` turns rules into flag columns like those of
the built-in rules.  So they take part in the findings log, the load and the audits, and no
rule needs code of its own.  Checks that look up the same parent rows or add up the same child
rows share one join.

=========  ==========================================  ======================================
check      parameters                                  fires when
=========  ==========================================  ======================================
range      ``low``, ``high``, ``below`` (any of them)  the value is under low, over high, or not below
list       ``values``                                  the value is one of them
length     ``most``                                    the text is longer
pattern    ``regex``                                   the whole text doesn't match
reference  ``table``, ``column``                       no row of that table has the value
total      ``table``, ``column``, ``of``, ``most``     the ``of`` of the rows with the value add up to more
=========  ==========================================  ======================================

A check looks only within the row's own ``source_db``, and NULL never fires.  Lists, lengths and
references ignore trailing blanks; lists and references also ignore case.

A rejected product is treated as under rule 6, an order as under rule 8 and a line as under
rule 2, its order's other lines included.  Customers and suppliers can't be rejected.  ``fix`` writes
``replacement`` into the column, and ``allow`` only reports.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import code_key, trimmed_length
from starweave.operators.rules import ALLOW, FIX, REJECT, RULES, FlaggedSources, Rule, flag
from starweave.sources.scratch import splittable
from starweave.sources.tables import Sources

#: Field of the sources that holds a table, and the rule under which its rejected rows act.
FIELDS = {"customers": "customers", "suppliers": "suppliers", "categories": "categories", "shippers": "shippers",
          "products": "products", "orders": "orders", "order_details": "lines"}
REJECTED_AS = {"products": 6, "orders": 8, "order_details": 2}
CHECKED = ("customers", "suppliers", "products", "orders", "order_details")
PARAMETERS = {"range": {"low", "high", "below"}, "list": {"values"}, "length": {"most"}, "pattern": {"regex"},
              "reference": {"table", "column"}, "total": {"table", "column", "of", "most"}}


@dataclass(frozen=True)
class DeclaredRule:
    """One rule; ``DeclaredRule(**entry)`` reads an entry of a JSON file."""

    number: int
    table: str
    column: str
    check: str
    action: str
    parameters: dict = field(default_factory=dict, hash=False)
    replacement: str | None = None

    def __post_init__(self):
        given, known = set(self.parameters), PARAMETERS.get(self.check)
        problem = (
            f"its number belongs to a built-in rule" if self.number in RULES else
            f"no table {self.table!r} can be checked" if self.table not in CHECKED else
            f"unknown check {self.check!r}" if known is None else
            f"parameters of {self.check} are {sorted(known)}" if not given or given - known
            or (self.check != "range" and given != known) else
            f"unknown table {self.parameters['table']!r}" if self.parameters.get("table", self.table) not in FIELDS else
            f"unknown action {self.action!r}" if self.action not in (REJECT, FIX, ALLOW) else
            f"rows of {self.table} can't be rejected" if self.action == REJECT and self.table not in REJECTED_AS else
            "a fix needs a replacement" if self.action == FIX and self.replacement is None else None)
        if problem:
            raise ValueError(f"rule {self.number}: {problem}")

    def described(self) -> Rule:
        return Rule(self.number, (self.table,), self.action, f"{self.column} {self.check} {self.parameters}")


def _comparable(df: DataFrame, column: str) -> Column:
    return code_key(column) if isinstance(df.schema[column].dataType, T.StringType) else F.col(column)


class DeclaredRules:
    """Declared rules over the tables they look into."""

    def __init__(self, rules: Iterable[DeclaredRule], sources: Sources):
        self.rules, self.sources = tuple(rules), sources
        numbers = [r.number for r in self.rules]
        if len(set(numbers)) < len(numbers):
            raise ValueError(f"rule numbers repeat: {sorted(numbers)}")

    def of(self, table: str) -> list[DeclaredRule]:
        return [r for r in self.rules if r.table == table]

    def _looked_up(self, df: DataFrame, rules: list[DeclaredRule]) -> tuple[DataFrame, dict[int, Column]]:
        """Join what references and totals need, once per table and pair of columns."""
        needs: dict[tuple, list[DeclaredRule]] = {}
        for r in rules:
            if r.check in ("reference", "total"):
                needs.setdefault((r.column, r.parameters["table"], r.parameters["column"]), []).append(r)
        columns = df.columns
        found: dict[int, Column] = {}
        for i, ((column, table, key), sharing) in enumerate(needs.items()):
            other = getattr(self.sources, FIELDS[table])
            sums = [F.sum(r.parameters["of"]).alias(f"_sum{r.number}") for r in sharing if r.check == "total"]
            keys = other.where(F.col(key).isNotNull()).groupBy(
                F.col("source_db").alias("_src"), _comparable(other, key).alias("_key")).agg(F.lit(True).alias(f"_hit{i}"), *sums)
            df = df.join(splittable(keys), (F.col("source_db") == F.col("_src")) & (_comparable(df, column) == F.col("_key")),
                         "left").drop("_src", "_key")
            for r in sharing:
                found[r.number] = F.col(f"_hit{i}").isNull() if r.check == "reference" else (
                    F.col(f"_sum{r.number}") > r.parameters["most"])
        return df, found

    def flagged(self, df: DataFrame, table: str) -> DataFrame:
        """The rows of a table with a flag column per declared rule."""
        rules = self.of(table)
        if not rules:
            return df
        joined, found = self._looked_up(df, rules)
        flags = {}
        for r in rules:
            value, p = F.col(r.column), r.parameters
            kind = df.schema[r.column].dataType
            if r.check == "range":
                bounds = [(value < F.lit(p["low"]).cast(kind)) if "low" in p else None,
                          (value > F.lit(p["high"]).cast(kind)) if "high" in p else None,
                          (value >= F.lit(p["below"]).cast(kind)) if "below" in p else None]
                fires = F.greatest(*[b for b in bounds if b is not None], F.lit(False))
            elif r.check == "list":
                fires = _comparable(df, r.column).isin(
                    [v.upper().rstrip() if isinstance(v, str) else v for v in p["values"]])
            elif r.check == "length":
                fires = trimmed_length(r.column) > p["most"]
            elif r.check == "pattern":
                fires = ~value.rlike(rf"\A(?:{p['regex']})\z")
            else:
                fires = found[r.number]
            flags[flag(r.number)] = F.coalesce(value.isNotNull() & fires, F.lit(False))
        return joined.withColumns(flags).select(*df.columns, *flags)

    def applied(self, df: DataFrame, table: str) -> DataFrame:
        """Flagged rows as the load takes them: values fixed, and rejected rows flagged like
        those of the built-in rule that rejects rows of this table."""
        rejects = [F.col(flag(r.number)) for r in self.of(table) if r.action == REJECT]
        if rejects:
            own = flag(REJECTED_AS[table])
            df = df.withColumn(own, F.greatest(F.col(own), *rejects))
        for r in self.of(table):
            if r.action == FIX:
                df = df.withColumn(r.column, F.when(F.col(flag(r.number)), F.lit(r.replacement).cast(df.schema[r.column].dataType))
                                   .otherwise(F.col(r.column)))
        return df

    def flag_all(self, flagged: FlaggedSources) -> FlaggedSources:
        """All tables with their declared flags, which then also appear among the findings."""
        tables = {FIELDS[t]: self.flagged(getattr(flagged, FIELDS[t]), t) for t in CHECKED}
        return replace(flagged, **tables, declared=tuple(r.described() for r in self.rules))

    def breaking_rows(self) -> DataFrame:
        """``rule_no`` and ``rows``: how many rows of the tables break each rule."""
        out = None
        for table in CHECKED:
            df = getattr(self.sources, FIELDS[table])
            here = [r for r in self.of(table) if r.column in df.columns]
            if not here:
                continue
            counted = DeclaredRules(here, self.sources).flagged(df, table).agg(
                *[F.count_if(flag(r.number)).alias(flag(r.number)) for r in here])
            rows = counted.select(F.inline(F.array(*[F.struct(F.lit(r.number).alias("rule_no"), F.col(flag(r.number)).alias("rows"))
                                                     for r in here])))
            out = rows if out is None else out.unionAll(rows)
        return out


def as_sources(tables: dict[str, DataFrame], sources: Sources) -> Sources:
    """A loaded warehouse in the shape of one source, so that the same rules can check it."""
    one = lambda df: df.withColumn("source_db", F.lit("warehouse"))
    return Sources(
        customers=one(tables["dim_customers"]), suppliers=one(tables["dim_suppliers"]), products=one(tables["dim_products"]),
        orders=one(tables["stage_orders"]), lines=one(tables["line_dispositions"].where(F.col("disposition") == "loaded")),
        categories=one(sources.categories), shippers=one(sources.shippers))


def declared_rule_audit(rules: Iterable[DeclaredRule], sources: Sources, tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared rule the rows that break it in the sources and in the loaded warehouse (NULL
    where the warehouse lacks the column)."""
    rules = tuple(rules)
    before = DeclaredRules(rules, sources).breaking_rows().withColumnRenamed("rows", "source_rows")
    after = DeclaredRules(rules, as_sources(tables, sources)).breaking_rows()
    return before.join(after.withColumnRenamed("rows", "warehouse_rows"), "rule_no", "left") if after is not None else (
        before.withColumn("warehouse_rows", F.lit(None).cast("long")))

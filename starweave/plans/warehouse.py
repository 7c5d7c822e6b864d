"""The whole warehouse as one set of DataFrames.

``build_warehouse`` wires the loads together: rule flags (evaluated, or taken
from a supplied log), calendar, dimensions, staging, resolved lines and fact.
Everything is lazy except surrogate-key assignment, which saves the sorted keys,
and the lookups of unknown and repeated keys, which are saved too.  ``plans.publish`` writes these tables as one versioned,
checked, all-or-nothing warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.declared import DeclaredRules
from starweave.operators.rules import (
    FlaggedSources,
    evaluate_rules,
    order_header_flags,
    unknown_customers,
    unknown_products,
)
from starweave.plans.calendar import build_dim_time
from starweave.plans.dimensions import (
    build_dim_customers,
    build_dim_products,
    build_dim_suppliers,
    stage_order_rows,
    stage_rows_from_table,
    stage_orders_table,
)
from starweave.plans.facts import (
    attach_product_lookup,
    fact_rows,
    line_dispositions,
    product_lookup,
    resolve_lines,
    resolve_staging,
    rule_flags_for_lines,
)
from starweave.sources.findings_log import flags_from_log, normalize_log
from starweave.sources.tables import Sources


@dataclass
class Warehouse:
    """The loaded tables, plus the working frames reports and audits reuse."""

    flagged: FlaggedSources | None
    findings: DataFrame
    dim_time: DataFrame
    dim_customers: DataFrame
    dim_suppliers: DataFrame
    dim_products: DataFrame
    stage_rows: DataFrame
    resolved_staging: DataFrame
    resolved_lines: DataFrame
    fact_orders: DataFrame

    @property
    def stage_orders(self) -> DataFrame:
        return stage_orders_table(self.stage_rows)

    @property
    def dispositions(self) -> DataFrame:
        return line_dispositions(self.resolved_lines)

    def tables(self) -> dict[str, DataFrame]:
        """The tables a load publishes, by name."""
        return {
            "findings": self.findings,
            "dim_time": self.dim_time,
            "dim_customers": self.dim_customers,
            "dim_suppliers": self.dim_suppliers,
            "dim_products": self.dim_products,
            "stage_orders": self.stage_orders,
            "fact_orders": self.fact_orders,
        }


def flag_sources_from_log(sources: Sources, log: DataFrame) -> FlaggedSources:
    """Attach rule flags from a supplied findings log.  No rule is evaluated."""
    norm = normalize_log(log)
    return FlaggedSources(
        customers=flags_from_log(sources.customers, norm, "customers"),
        suppliers=flags_from_log(sources.suppliers, norm, "suppliers"),
        products=flags_from_log(sources.products, norm, "products"),
        orders=flags_from_log(sources.orders, norm, "orders"),
        lines=flags_from_log(sources.lines, norm, "order_details", (2, 3, 7)),
    )


def accepted_stage_rows(sources: Sources, flagged: FlaggedSources, log: DataFrame | None = None,
                        declared: DeclaredRules | None = None, strangers: DataFrame | None = None) -> DataFrame:
    """The staged order headers.  They need only rules 8 and 9 and the declared ones, so evaluated
    rules skip rule 10's line totals.  ``strangers`` may hold the orders' ``unknown_customers``."""
    if log is not None:
        orders = flagged.orders
    else:
        orders = order_header_flags(sources.orders, sources.customers, sources.shippers, strangers)
        orders = declared.flagged(orders, "orders") if declared else orders
    return stage_order_rows(declared.applied(orders, "orders") if declared else orders, few_repeats=True)


def published_warehouse(sources: Sources, tables: dict[str, DataFrame]) -> Warehouse:
    """A published warehouse in the form that reports and audits take.

    No rule is evaluated and no dimension built; ``flagged`` is None.
    """
    stage_rows = stage_rows_from_table(tables["stage_orders"])
    return Warehouse(
        flagged=None,
        stage_rows=stage_rows,
        resolved_staging=resolve_staging(stage_rows, tables["dim_customers"], sources.shippers),
        resolved_lines=tables["line_dispositions"],
        **{t: tables[t] for t in ("findings", "dim_time", "dim_customers", "dim_suppliers", "dim_products",
                                  "fact_orders")},
    )


def build_warehouse(spark: SparkSession, sources: Sources, log: DataFrame | None = None,
                    existing: dict[str, DataFrame] | None = None,
                    built: dict[str, DataFrame] | None = None,
                    flagged: FlaggedSources | None = None,
                    declared: DeclaredRules | None = None) -> Warehouse:
    """Build every warehouse table from the sources.

    With ``log`` the loads act on the supplied findings instead of evaluating
    the rules.  ``existing`` may hold previously published dimensions, whose
    surrogate keys are kept.  ``built`` may hold dimensions and staged orders
    already built and written by this run, which are used as they are.  ``flagged`` may hold the
    flagged sources when the caller has them already.  ``declared`` rules then need
    ``built`` dimensions and staged orders, which already follow them.
    """
    existing = existing or {}
    built = built or {}
    # Flags that the caller already has come without the lookup of product keys.
    strangers = None
    if flagged is None and log is None:
        strangers = unknown_customers(sources.orders, sources.customers)
        flagged = evaluate_rules(sources, unknown_products(sources.lines, sources.products), strangers)
    elif flagged is None:
        flagged = flag_sources_from_log(sources, log)
    deciding = flagged.lines if declared is None else None
    dim_customers = built["dim_customers"] if "dim_customers" in built else build_dim_customers(
        spark, flagged.customers, existing.get("dim_customers"))
    dim_suppliers = built["dim_suppliers"] if "dim_suppliers" in built else build_dim_suppliers(
        spark, flagged.suppliers, existing.get("dim_suppliers"))
    dim_products = built["dim_products"] if "dim_products" in built else build_dim_products(
        spark, flagged.products, sources.categories, existing.get("dim_products"))
    stage_rows = stage_rows_from_table(built["stage_orders"]) if "stage_orders" in built else accepted_stage_rows(
        sources, flagged, log, strangers=strangers)
    resolved_staging = resolve_staging(stage_rows, dim_customers, sources.shippers)

    lookup = product_lookup(sources.products, dim_products, dim_suppliers)
    lines = attach_product_lookup(sources.lines, lookup)
    if log is None:
        lines = rule_flags_for_lines(lines)
    else:
        lines = flags_from_log(lines, normalize_log(log), "order_details", (2, 3, 7))
    if declared:
        lines = declared.applied(declared.flagged(lines, "order_details"), "order_details")
    resolved = resolve_lines(lines, resolved_staging, deciding)
    return Warehouse(
        flagged=flagged,
        findings=flagged.findings(),
        dim_time=build_dim_time(spark),
        dim_customers=dim_customers,
        dim_suppliers=dim_suppliers,
        dim_products=dim_products,
        stage_rows=stage_rows,
        resolved_staging=resolved_staging,
        resolved_lines=resolved,
        fact_orders=fact_rows(resolved),
    )

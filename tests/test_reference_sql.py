"""Each job against its reference SQL, on the small tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from compare import compare
from starweave import jobs
from starweave import reference_sql as R
from starweave import reference_sql_audits as A

CASES = {
    "dq_findings_build": (jobs.dq_findings_build, R.DQ_FINDINGS_BUILD_SQL),
    "rule_product_price": (jobs.rule_product_price, R.RULE_PRODUCT_PRICE_SQL),
    "rule_line_quantity": (jobs.rule_line_quantity, R.RULE_LINE_QUANTITY_SQL),
    "rule_high_discount": (jobs.rule_high_discount, R.RULE_HIGH_DISCOUNT_SQL),
    "rule_country_alias": (jobs.rule_country_alias, R.RULE_COUNTRY_ALIAS_SQL),
    "rule_postal_length": (jobs.rule_postal_length, R.RULE_POSTAL_LENGTH_SQL),
    "rule_product_references": (jobs.rule_product_references, R.RULE_PRODUCT_REFERENCES_SQL),
    "rule_line_product": (jobs.rule_line_product, R.RULE_LINE_PRODUCT_SQL),
    "rule_order_customer_address": (jobs.rule_order_customer_address, R.RULE_ORDER_CUSTOMER_ADDRESS_SQL),
    "rule_order_shipper": (jobs.rule_order_shipper, R.RULE_ORDER_SHIPPER_SQL),
    "rule_freight_over_total": (jobs.rule_freight_over_total, R.RULE_FREIGHT_OVER_TOTAL_SQL),
    "rule_missing_ship_date": (jobs.rule_missing_ship_date, R.RULE_MISSING_SHIP_DATE_SQL),
    "order_line_totals": (jobs.order_line_totals, R.ORDER_LINE_TOTALS_SQL),
    "product_reject_filter": (jobs.product_reject_filter, R.PRODUCT_REJECT_FILTER_SQL),
    "order_reject_with_override": (jobs.order_reject_with_override, R.ORDER_REJECT_WITH_OVERRIDE_SQL),
    "line_cascade_reject": (jobs.line_cascade_reject, R.LINE_CASCADE_REJECT_SQL),
    "country_standardize": (jobs.country_standardize, R.COUNTRY_STANDARDIZE_SQL),
    "product_category_join": (jobs.product_category_join_job, R.PRODUCT_CATEGORY_JOIN_SQL),
    "order_date_roles": (jobs.order_date_roles, R.ORDER_DATE_ROLES_SQL),
    "dq_log_normalize": (jobs.dq_log_normalize, R.DQ_LOG_NORMALIZE_SQL),
    "customer_dimension_load": (jobs.customer_dimension_load, R.CUSTOMER_DIMENSION_LOAD_SQL),
    "product_dimension_load": (jobs.product_dimension_load, R.PRODUCT_DIMENSION_LOAD_SQL),
    "order_staging_load": (jobs.order_staging_load, R.ORDER_STAGING_LOAD_SQL),
    "warehouse_full_load": (jobs.warehouse_full_load, R.FACT_ORDERS_LOAD_SQL),
    "explain_fact_losses": (jobs.explain_fact_losses, R.EXPLAIN_FACT_LOSSES_SQL),
    "revenue_by_category_year": (jobs.revenue_by_category_year, R.REVENUE_BY_CATEGORY_YEAR_SQL),
    "revenue_by_country_quarter": (jobs.revenue_by_country_quarter, R.REVENUE_BY_COUNTRY_QUARTER_SQL),
    "supplier_revenue_share": (jobs.supplier_revenue_share, R.SUPPLIER_REVENUE_SHARE_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, R.TOP_PRODUCTS_BY_REVENUE_SQL),
    "employee_sales_ranking": (jobs.employee_sales_ranking, R.EMPLOYEE_SALES_RANKING_SQL),
    "open_order_backlog": (jobs.open_order_backlog, R.OPEN_ORDER_BACKLOG_SQL),
    "shipper_on_time_rate": (jobs.shipper_on_time_rate, R.SHIPPER_ON_TIME_RATE_SQL),
    "dq_findings_summary": (jobs.dq_findings_summary, R.DQ_FINDINGS_SUMMARY_SQL),
    "reconcile_counts": (jobs.reconcile_counts, R.RECONCILE_COUNTS_SQL),
    "as_written_party_dimensions": (jobs.as_written_party_dimensions, R.AS_WRITTEN_PARTY_DIMENSIONS_SQL),
    "as_written_line_dispositions": (jobs.as_written_line_dispositions, R.AS_WRITTEN_LINE_DISPOSITIONS_SQL),
    "supplier_dimension_load": (jobs.supplier_dimension_load, R.SUPPLIER_DIMENSION_LOAD_SQL),
    "fact_incremental_upsert": (jobs.fact_incremental_upsert, R.FACT_ORDERS_LOAD_SQL),
    "rule_rejection_trial": (jobs.rule_rejection_trial, R.RULE_REJECTION_TRIAL_SQL),
    "late_line_report": (jobs.late_line_report, R.LATE_LINE_REPORT_SQL),
    "daily_revenue_late_cutoff": (jobs.daily_revenue_late_cutoff, R.DAILY_REVENUE_LATE_CUTOFF_SQL),
    "sales_mart_from_warehouse": (jobs.sales_mart_from_warehouse, R.SALES_MART_SQL),
    "incremental_sales_mart": (jobs.incremental_sales_mart, R.INCREMENTAL_SALES_MART_SQL),
    "flagged_value_fix": (jobs.flagged_value_fix, A.FLAGGED_VALUE_FIX_SQL),
    "dq_log_reconcile": (jobs.dq_log_reconcile, A.DQ_LOG_RECONCILE_SQL),
    "source_schema_validation": (jobs.source_schema_validation, A.SOURCE_SCHEMA_VALIDATION_SQL),
    "source_key_check": (jobs.source_key_check, A.SOURCE_KEY_CHECK_SQL),
    "audit_before_after": (jobs.audit_before_after, A.AUDIT_BEFORE_AFTER_SQL),
    "trace_flagged_keys": (jobs.trace_flagged_keys, A.TRACE_FLAGGED_KEYS_SQL),
    "audit_fixes": (jobs.audit_fixes, A.AUDIT_FIXES_SQL),
    "cross_source_duplicate_keys": (jobs.cross_source_duplicate_keys, A.CROSS_SOURCE_DUPLICATE_KEYS_SQL),
    "postal_shape_profile": (jobs.postal_shape_profile, A.POSTAL_SHAPE_PROFILE_SQL),
    "customer_order_history": (jobs.customer_order_history, A.CUSTOMER_ORDER_HISTORY_SQL),
    "freight_ratio_by_shipper": (jobs.freight_ratio_by_shipper, A.FREIGHT_RATIO_BY_SHIPPER_SQL),
    "line_loss_by_month": (jobs.line_loss_by_month, A.LINE_LOSS_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_small_tables(spark, tiny_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, tiny_dir), tiny_dir, sql) == []


ODD_CASES = ["dq_findings_build", "incremental_sales_mart", "line_cascade_reject", "customer_dimension_load", "product_dimension_load",
             "order_staging_load", "explain_fact_losses", "dq_log_normalize", "rule_rejection_trial", "late_line_report",
             "source_key_check", "source_schema_validation", "dq_log_reconcile", "postal_shape_profile"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_dir, sql) == []

"""starweave: a Spark-native star-schema loader with rule-driven data quality.

Two order-entry databases of one shape are checked against twelve data-quality
rules, repaired or filtered according to each rule's action, and merged into a
star schema (customer, supplier, product and calendar dimensions around an
order-line fact).  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.

Layout:

- ``sources``: declared source schemas, validated reads, the supplied findings log.
- ``functions``: column expressions (text normalisation, dates, money).
- ``operators``: rules, actions, keys and merges: reusable DataFrame -> DataFrame steps.
- ``plans``: the warehouse loads, reports, audits and profiles built from operators.
- ``streaming``: Structured Streaming versions of the line and order loads.
- ``jobs``: runnable jobs of the form ``job(spark, source_dir) -> DataFrame``.
"""

__all__ = ["jobs"]

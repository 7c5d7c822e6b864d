"""Writing the warehouse: versioned, checked, all-or-nothing, restartable.

Layout under a warehouse root (any Hadoop-compatible path):

- ``versions/<version>/<table>-<attempt>/``: one Parquet folder per table of a
  load; a table written again (after a stop) gets a new attempt folder.
- ``progress/``: one JSON entry per table a load has written, naming its folder.
- ``commits/``: one JSON entry per published version.
- ``counts/``: the row counts of every published version's tables.
- ``rejected/``: one JSON entry per version that failed its checks.

Every log entry has a folder of its own, so loads may write entries at the same time.

Readers take the latest committed version, so a load that stops partway is
never visible.  A load first looks for an unfinished version of the same
input (same fingerprint, progress rows, neither published nor rejected).  Its own
new version takes over the tables that one already wrote and redoes the rest, so a
restart neither loses nor duplicates rows, and no two loads ever write to one version.  A table is only ever read from the folder its progress
row names, so a half-written folder of a stopped load is never read, and no
folder is overwritten.  ``WarehouseStore.clear`` removes what no recent version needs.  Before committing, the written tables are
checked (primary keys, foreign keys, required columns); a violation stops
the load unpublished.  Surrogate keys of the last published dimensions are
kept, so natural keys keep their surrogate keys across loads.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.plans.audits import source_schema_validation, warehouse_constraint_check
from starweave.plans.calendar import build_dim_time
from starweave.plans.dimensions import build_dim_customers, build_dim_products, build_dim_suppliers
from starweave.plans.dimensions import stage_orders_table
from starweave.plans.facts import LINE_COLUMNS, fact_rows
from starweave.plans.warehouse import accepted_stage_rows, build_warehouse, flag_sources_from_log
from starweave.operators.declared import DeclaredRule, DeclaredRules, declared_rule_audit
from starweave.operators.rules import evaluate_rules, party_flags, product_flags, unknown_customers, unknown_products
from starweave.sources.scratch import remove_folder, removed_afterwards
from starweave.sources.tables import Sources

TABLE_ORDER = ("findings", "dim_time", "dim_customers", "dim_suppliers", "dim_products", "stage_orders",
               "line_dispositions", "fact_orders", "quarantine_overlength")
DIMENSIONS = ("dim_customers", "dim_suppliers", "dim_products")
KEYED = (*DIMENSIONS, "line_dispositions", "fact_orders", "declared_rule_audit")


#: Part of every fingerprint; to be raised when the rules or loads change their results.
LOGIC_VERSION = 4
_LOG_SCHEMA = ("version string, fingerprint string, table string, at string, path string, changes string, base string, "
               "number string, scope string")
#: Changes that readers merge into a table before a further one rewrites it.
CHANGES_KEPT = 8
VERSION_TIME = "%Y%m%dT%H%M%S"
#: Table folders that this process wrote.
_written_here: set[str] = set()
ANY_VERSION = "any"
_COUNTS_SCHEMA = "version string, table string, rows long"


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a given table (used to rehearse restarts)."""


class Superseded(RuntimeError):
    """Another load published since this one read the warehouse; nothing was published."""


class ConstraintViolation(RuntimeError):
    """The written tables break a key or not-null constraint; nothing was published."""


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when the session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def input_fingerprint(frames: list[DataFrame], mode: str) -> str:
    """A digest of the load mode and of the files behind the inputs: names, sizes and times.

    The files of all inputs are digested in one Spark job; the driver gets two numbers.
    """
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = reduce(DataFrame.unionAll, [df.select(F.lit(i).alias("input"), *file) for i, df in enumerate(frames)]).distinct()
    number, digest = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).head()
    return hashlib.sha1(f"{LOGIC_VERSION} {mode} {number} {digest}".encode()).hexdigest()


class WarehouseStore:
    """Versioned warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_json(self, name: str, schema: str = _LOG_SCHEMA) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{name}/entry-*")
        except AnalysisException:
            return None

    def _append(self, name: str, row: dict, entry: str | None = None) -> str:
        columns = [F.lit(row.get(c.split()[0])).cast("string").alias(c.split()[0]) for c in _LOG_SCHEMA.split(", ")]
        path = f"{self.root}/{name}/{entry or f'entry-{uuid.uuid4().hex}'}"
        self.spark.range(0, 1, 1, 1).select(*columns).write.json(path)
        return path

    def new_table_path(self, version: str, table: str) -> str:
        path = f"{self.root}/versions/{version}/{table}-{uuid.uuid4().hex[:12]}"
        _written_here.add(path)
        return path

    def clear(self, keep: int = 2, grace: dt.timedelta = dt.timedelta(days=1)) -> None:
        """Remove the table folders that no kept version needs.

        The latest ``keep`` versions stay, and so does every version that was still the latest
        within ``grace``, for readers that began on it.  Loads that began before that and were never
        published are given up, so ``grace`` must be longer than a load.  Only folders that this process
        wrote are removed.
        """
        since = dt.datetime.now(dt.timezone.utc) - grace
        commits = self._read_json("commits")
        published = commits.orderBy(*_newest_first()).select("version", "at").collect() if commits is not None else []
        replaced_at = [None, *(r["at"] for r in published)]
        kept = {r["version"] for i, r in enumerate(published) if i < keep or replaced_at[i] > _text(since)}
        progress = self._read_json("progress")
        paths: dict[str, set[str]] = {}
        for r in progress.collect() if progress is not None else []:
            paths.setdefault(r["version"], set()).update([r["path"], *sum(json.loads(r["changes"] or "[]"), [])])
        done = {r["version"] for r in published}
        begun = {p.split("/versions/")[1].split("/")[0] for p in _written_here if p.startswith(f"{self.root}/versions/")} | set(paths)
        running = {v for v in begun - done if v.split("-")[0] > since.strftime(VERSION_TIME)}
        needed = set().union(*(paths.get(v, set()) for v in kept | running))
        gone = {p for p in _written_here if p.startswith(f"{self.root}/versions/") and p not in needed
                and p.split("/versions/")[1].split("/")[0] not in running}
        for version in sorted(v for v in paths if paths[v] & gone and v not in kept):  # first, so that nobody turns to them
            self._append("removed" if version in done else "rejected", {"version": version, "at": _now()})
        for path in sorted(gone):
            remove_folder(self.spark, path)
            _written_here.discard(path)

    def written_tables(self, version: str) -> dict[str, dict]:
        """The log entry of the last write of every table of a version."""
        progress = self._read_json("progress")
        if progress is None:
            return {}
        latest: dict[str, dict] = {}
        for r in progress.where(F.col("version") == version).collect():
            if r["table"] not in latest or r["at"] > latest[r["table"]]["at"]:
                latest[r["table"]] = r.asDict()
        return latest

    def _table(self, entry: dict) -> DataFrame:
        """A table as its log entry describes it: one folder, and the changes merged into it since.

        A change is a folder of keys whose rows it replaces and a folder of the rows that take their place.
        """
        df = self.spark.read.parquet(entry["path"])
        for replaced, rows in json.loads(entry["changes"] or "[]"):
            keys = self.spark.read.parquet(replaced)
            df = df.join(keys, keys.columns, "left_anti").select(df.columns).unionByName(self.spark.read.parquet(rows))
        return df

    def published_version(self) -> str | None:
        commits = self._read_json("commits")
        if commits is None:
            return None
        last = commits.orderBy(*_newest_first()).select("version").head()
        return last[0] if last else None

    def first_version(self) -> str:
        """The version that was published first."""
        return self._read_json("commits").orderBy(*_newest_first(F.asc)).select("version").head()[0]

    def scope_of(self, version: str) -> str | None:
        """What part of the input a published version holds (empty: all of it)."""
        return self._read_json("commits").where(F.col("version") == version).select("scope").head()[0]

    def publication(self, version: str) -> dict:
        """The commit of a published version: its ``number`` counts publications from 1, ``fingerprint`` tells its input."""
        row = self._read_json("commits").where(F.col("version") == version).head().asDict()
        return row | {"number": int(row["number"])}

    def removed_versions(self) -> set[str]:
        """Published versions that were cleared."""
        removed = self._read_json("removed")
        return set() if removed is None else {r[0] for r in removed.select("version").distinct().collect()}

    def rows_apart(self, table: str, base: str, version: str) -> tuple[DataFrame, DataFrame]:
        """A table's rows in two versions, without those that later changes left in files that both versions share."""
        old, new = self.written_tables(base)[table], self.written_tables(version)[table]
        before, after = (json.loads(entry["changes"] or "[]") for entry in (old, new))
        rows = self._table(old), self._table(new)
        if old["path"] != new["path"] or after[:len(before)] != before:
            return rows
        keys = [self.spark.read.parquet(replaced) for replaced, _ in after[len(before):]]
        if not keys:
            return rows[0].limit(0), rows[1].limit(0)
        if any(set(k.columns) != set(keys[0].columns) for k in keys):
            return rows
        written = [self.spark.read.parquet(path).select(keys[0].columns) for _, path in after[len(before):]]
        touched = reduce(DataFrame.unionByName, keys + written).distinct()
        return tuple(df.join(touched, touched.columns, "left_semi").select(df.columns) for df in rows)

    def read_published_table(self, table: str) -> DataFrame | None:
        """One table of the latest published version, or None."""
        version = self.published_version()
        return None if version is None else self.read(version, table)

    def publish(self, tables: dict[str, DataFrame], fingerprint: str = "") -> dict[str, DataFrame]:
        """Write the given tables as a new version and publish it; returns them read back."""
        version = new_version()
        out = {t: self.write(version, fingerprint, t, df) for t, df in tables.items()}
        self.commit(version, fingerprint)
        return out

    def read_published(self) -> dict[str, DataFrame]:
        """The tables of the latest published version (empty when nothing is published)."""
        version = self.published_version()
        if version is None:
            return {}
        return self.read_version(version)

    def read_version(self, version: str) -> dict[str, DataFrame]:
        """All tables of a version."""
        return {t: self._table(entry) for t, entry in self.written_tables(version).items()}

    def unfinished(self, fingerprint: str) -> tuple[str | None, set[str]]:
        """The latest unpublished version of this input and the tables it already wrote."""
        progress = self._read_json("progress")
        if progress is None:
            return None, set()
        commits = self._read_json("commits")
        mine = progress.where(F.col("fingerprint") == fingerprint)
        for ended in (commits, self._read_json("rejected")):
            if ended is not None:
                mine = mine.join(ended.select("version"), "version", "left_anti")
        rows = mine.select("version", "table", "at").collect()
        if not rows:
            return None, set()
        version = max(rows, key=lambda r: (r["at"], r["version"]))["version"]
        return version, {r["table"] for r in rows if r["version"] == version}

    def write(self, version: str, fingerprint: str, table: str, df: DataFrame, base: str | None = None) -> DataFrame:
        """Write a table of a version.  ``base`` is the version whose surrogate keys it keeps."""
        path = self.new_table_path(version, table)
        df.write.parquet(path)
        self._append("progress", {"version": version, "fingerprint": fingerprint, "table": table, "at": _now(),
                                  "path": path, "base": base})
        return self.spark.read.parquet(path)

    def write_change(self, version: str, fingerprint: str, old: dict, replaced: DataFrame,
                     rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Make a table of the version out of an older one: ``rows`` take the place of all rows that
        have a key in ``replaced``.  The older table's files stay as they are.

        Returns the table and the written ``rows``, both read back.  After ``CHANGES_KEPT`` changes the table is written whole.
        """
        table, changes = old["table"], json.loads(old["changes"] or "[]")
        paths = [self.new_table_path(version, f"{table}-{part}") for part in ("replaced", "rows")]
        for df, path in zip((replaced.distinct(), rows), paths):
            df.write.parquet(path)
        entry = old | {"version": version, "fingerprint": fingerprint, "at": _now(), "changes": json.dumps([*changes, paths])}
        if len(changes) >= CHANGES_KEPT:
            entry |= {"path": self.new_table_path(version, table), "changes": None}
            self._table(old | {"changes": json.dumps([*changes, paths])}).write.parquet(entry["path"])
        self._append("progress", entry)
        return self._table(entry), self.spark.read.parquet(paths[1])

    def take_over(self, version: str, fingerprint: str, entry: dict) -> DataFrame:
        """Make a table that another version has part of this one too."""
        self._append("progress", entry | {"version": version, "fingerprint": fingerprint, "at": _now()})
        return self._table(entry)

    def published_for(self, fingerprint: str) -> dict[str, DataFrame] | None:
        """The published tables if the latest version was loaded from this input, else None."""
        version, commits = self.published_version(), self._read_json("commits")
        if version is None or commits.where((F.col("version") == version) & (F.col("fingerprint") == fingerprint)).isEmpty():
            return None
        return self.read_published()

    def reject(self, version: str, fingerprint: str) -> None:
        """Record that a version failed its checks; no later load takes its tables over."""
        self._append("rejected", {"version": version, "fingerprint": fingerprint, "table": None, "at": _now()})

    def read(self, version: str, table: str) -> DataFrame:
        return self._table(self.written_tables(version)[table])

    def record_counts(self, version: str) -> None:
        """Log the row counts of a version's tables, all counted in one job."""
        counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(version).alias("version"), F.lit(table).alias("table"), "rows")
            for table, df in self.read_version(version).items()]
        reduce(DataFrame.unionAll, counts).coalesce(1).write.json(f"{self.root}/counts/entry-{uuid.uuid4().hex}")

    def history(self) -> DataFrame:
        """``versions`` without ``readable``: what was published, whether or not it is still there."""
        return self.versions().drop("readable")

    def versions(self) -> DataFrame:
        """One row per published version and table: ``version`` (numbered from 1 in order of
        publication), ``table_name``, ``row_count``, ``is_current``, ``input_fingerprint`` and ``readable`` (its tables have not been removed).

        The window runs over one row per publication.
        """
        numbered = self._read_json("commits").select(
            F.col("version").alias("_id"), F.col("fingerprint").alias("input_fingerprint"),
            F.row_number().over(Window.orderBy(*_newest_first(F.asc))).alias("version"),
            (F.row_number().over(Window.orderBy(*_newest_first())) == 1).alias("is_current"))
        counts = self._read_json("counts", _COUNTS_SCHEMA).select(
            F.col("version").alias("_id"), F.col("table").alias("table_name"), F.col("rows").alias("row_count"))
        gone = list(self.removed_versions())
        return numbered.join(counts, "_id").select(
            "version", "table_name", "row_count", "is_current", "input_fingerprint", (~F.col("_id").isin(gone)).alias("readable"))

    def commit(self, version: str, fingerprint: str, scope: str = "", after: str | None = ANY_VERSION) -> None:
        """Publish a version.

        Commits are numbered, and the file system lets only one load take a number.  With ``after`` the
        commit fails with ``Superseded`` unless that version is still the latest (None: nothing is published).
        """
        while True:
            commits = self._read_json("commits")
            last = commits.agg(F.max(F.col("number").cast("long"))).head()[0] if commits is not None else 0
            if after is not ANY_VERSION and self.published_version() != after:
                raise Superseded(f"version {version} not published: {after} is no longer the latest")
            number = (last or 0) + 1
            pending = self._append("commits", {"version": version, "fingerprint": fingerprint, "at": _now(), "number": number,
                                               "scope": scope}, f"pending-{uuid.uuid4().hex}")
            taken = f"{self.root}/commits/entry-{number:08d}"
            if _move_if_free(self.spark, pending, taken) and [
                    r[0] for r in self.spark.read.schema(_LOG_SCHEMA).json(taken).select("version").collect()] == [version]:
                return


def _newest_first(direction=F.desc) -> list:
    return [direction(F.coalesce(F.col("number").cast("long"), F.lit(0))), direction("at"), direction("version")]


def _move_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False if the target exists."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    whole = lambda p: hadoop.Path(p).getFileSystem(conf).makeQualified(hadoop.Path(p))
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = hadoop.FileContext.getFileContext(whole(target).toUri(), conf)
    try:
        context.rename(whole(source), whole(target), options)
        return True
    except Py4JJavaError:
        if context.util().exists(whole(target)):
            return False
        raise


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime(VERSION_TIME) + "-" + uuid.uuid4().hex[:8]


def _now() -> str:
    return _text(dt.datetime.now(dt.timezone.utc))


def _text(time: dt.datetime) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def source_fingerprint(sources: Sources, log: DataFrame | None = None, rules: tuple[DeclaredRule, ...] = ()) -> str:
    """The fingerprint of a load's input."""
    inputs = [(sources.files or sources).table(t) for t in ("src_customers", "src_suppliers", "src_categories", "src_shippers",
                                         "src_products", "src_orders", "src_order_details")]
    mode = "rules" if log is None else "supplied_log"
    return input_fingerprint(inputs + ([log] if log is not None else []), f"{mode} {sources.scope}{rules or ''}")


def reference_tables(sources: Sources) -> list[DataFrame]:
    """The tables that the dimensions are built from, and the carriers."""
    return [sources.customers, sources.suppliers, sources.categories, sources.shippers, sources.products]


def publish_dimensions(spark: SparkSession, sources: Sources, root: str) -> dict[str, DataFrame]:
    """The dimensions of the sources, published under ``root``.

    They are built again only when a reference table has changed, and every natural key
    keeps its surrogate key.
    """
    store = WarehouseStore(spark, root)
    fingerprint = input_fingerprint(reference_tables(sources), "dimensions")
    published = store.published_for(fingerprint)
    if published:
        return published
    old = store.read_published()
    products = product_flags(sources.products, sources.categories, sources.suppliers)
    return store.publish({
        "dim_customers": build_dim_customers(spark, party_flags(sources.customers), old.get("dim_customers")),
        "dim_suppliers": build_dim_suppliers(spark, party_flags(sources.suppliers), old.get("dim_suppliers")),
        "dim_products": build_dim_products(spark, products, sources.categories, old.get("dim_products")),
    }, fingerprint)


def load_warehouse(spark: SparkSession, sources: Sources, root: str, log: DataFrame | None = None,
                   stop_after: str | None = None, tolerated: tuple[str, ...] = (),
                   rules: tuple[DeclaredRule, ...] = ()) -> dict[str, DataFrame]:
    """Load, check and publish the warehouse; returns the published tables.

    Each stage reads the tables earlier stages wrote, which cuts the plan's
    lineage at every table and lets a restart pick up where a stopped load
    ended.  ``stop_after`` names a table after whose write the load stops
    with ``LoadStopped``.  NULLs in a required column named in ``tolerated`` do
    not stop the load; they are published as the table ``tolerated_violations``.
    ``rules`` are the caller's own.  They act beside the built-in ones, and the table
    ``declared_rule_audit`` counts the rows that break them before and after the load.
    """
    while True:
        try:
            with removed_afterwards(spark):
                return load_once(spark, sources, root, log, stop_after, tolerated, rules)
        except Superseded:
            continue  # what does not hold surrogate keys is taken over


def load_once(spark: SparkSession, sources: Sources, root: str, log: DataFrame | None = None,
              stop_after: str | None = None, tolerated: tuple[str, ...] = (),
              rules: tuple[DeclaredRule, ...] = ()) -> dict[str, DataFrame]:
    """``load_warehouse`` that fails with ``Superseded`` if another load publishes meanwhile."""
    store = WarehouseStore(spark, root)
    fingerprint = source_fingerprint(sources, log, rules)
    base = store.published_version()
    previous = store.read_version(base) if base else {}
    stopped, done = store.unfinished(fingerprint)
    version = new_version()

    written: dict[str, DataFrame] = {}
    # Tables with surrogate keys are only right on the version whose keys they keep.
    done = {t: e for t, e in (store.written_tables(stopped) if done else {}).items() if t not in KEYED or e["base"] == base}

    def step(table: str, build) -> DataFrame:
        if table in done:
            written[table] = store.take_over(version, fingerprint, done[table])
        else:
            written[table] = store.write(version, fingerprint, table, build(), base)
            if stop_after == table:
                raise LoadStopped(f"stopped after writing {table} of version {version}")
        return written[table]

    strangers = unknown_customers(sources.orders, sources.customers) if log is None else None
    flagged = flag_sources_from_log(sources, log) if log is not None else evaluate_rules(
        sources, unknown_products(sources.lines, sources.products), strangers)
    declared = DeclaredRules(rules, sources)
    flagged = declared.flag_all(flagged) if rules else flagged
    existing = {d: previous[d] for d in DIMENSIONS if d in previous}
    step("findings", flagged.findings)
    step("dim_time", lambda: build_dim_time(spark))
    step("dim_customers", lambda: build_dim_customers(
        spark, declared.applied(flagged.customers, "customers"), existing.get("dim_customers")))
    step("dim_suppliers", lambda: build_dim_suppliers(
        spark, declared.applied(flagged.suppliers, "suppliers"), existing.get("dim_suppliers")))
    step("dim_products", lambda: build_dim_products(
        spark, declared.applied(flagged.products, "products"), sources.categories, existing.get("dim_products")))
    step("stage_orders", lambda: stage_orders_table(accepted_stage_rows(
        sources, flagged, log, declared if rules else None, strangers)))
    step("line_dispositions", lambda: build_warehouse(
        spark, sources, log, built=written, flagged=flagged, declared=declared if rules else None).resolved_lines.select(*LINE_COLUMNS))
    step("fact_orders", lambda: fact_rows(written["line_dispositions"]))
    step("quarantine_overlength", lambda: source_schema_validation(sources))
    if rules:
        step("declared_rule_audit", lambda: declared_rule_audit(rules, sources, written))

    check(store, version, fingerprint, written, tolerated)
    store.record_counts(version)
    store.commit(version, fingerprint, sources.scope, after=base)
    return written


def check(store: WarehouseStore, version: str, fingerprint: str, written: dict[str, DataFrame],
          tolerated: tuple[str, ...] = (), found: DataFrame | None = None) -> None:
    """Check the keys and required columns of a version; a violation rejects it.

    ``found`` gives the violations per check if they are known already.
    """
    found = warehouse_constraint_check(written) if found is None else found
    checks = found.where(F.col("bad_rows") > 0).collect()
    accepted = [r for r in checks if r["check_kind"] == "not_null" and r["column_name"] in tolerated]
    checks = [r for r in checks if r not in accepted]
    if checks:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_kind']}: {r['bad_rows']}" for r in checks)
        store.reject(version, fingerprint)
        raise ConstraintViolation(f"version {version} not published: {detail}")
    if tolerated:
        report = store.spark.createDataFrame(
            accepted, "table_name string, check_kind string, column_name string, bad_rows long")
        written["tolerated_violations"] = store.write(version, fingerprint, "tolerated_violations", report)

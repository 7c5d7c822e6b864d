"""Finding and masking secrets in texts, with SQL functions only.

Three patterns find what is plainly a secret: assignments to a secret's name, access
key ids and long hexadecimal strings.  Other long tokens are judged by two Markov models
of characters, one of random strings and one of ordinary identifiers: a token is a
secret if the first explains it far better.  Both models are trained from labelled
samples, which ``labelled_tokens`` draws from a corpus.

Texts are searched in chunks of some thousand characters that end where no match can go on,
so the work grows with a text's length, however many matches it holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import read_table

#: Kind: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens that the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: A chunk ends after a character that no match holds, or after a space that is not beside a colon or equals sign.
CHUNK = r"""(?s).{4000}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![:=\x20]))|.+"""
#: Characters the models tell apart; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CODES = len(ALPHABET) + 1
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """All matches, leftmost first and without overlap, as spans in code points.

    The text between matches and the matches themselves are laid end to end, which
    gives every match its offset.
    """
    match, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), match.alias("match"), value.alias("value"))
    start = lambda acc, x: acc["at"] + F.length(x["before"])
    found = lambda acc, x: F.array(F.struct(
        start(acc, x).alias("start"), F.lit(rank).alias("rank"), (start(acc, x) + F.length(x["match"])).alias("end"),
        F.lit(kind).alias("kind")))
    walk = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")),
        lambda acc, x: F.struct(
            (start(acc, x) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(acc["found"], found(acc, x))).otherwise(acc["found"]).alias("found")),
        lambda acc: acc["found"])
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(f"array<{SPAN}>"))


def chunks(text: Column) -> Column:
    """The text in chunks; a null or empty text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), F.array().cast("array<string>"))


def _in_chunks(text: Column, spans: Callable[[Column], Column]) -> Column:
    """The spans of all chunks, counted from the start of the text."""
    placed = F.aggregate(
        chunks(text), F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,text:string>>").alias("all")),
        lambda acc, c: F.struct((acc["at"] + F.length(c)).alias("at"), F.concat(
            acc["all"], F.array(F.struct(acc["at"].alias("at"), c.alias("text")))).alias("all")),
        lambda acc: acc["all"])
    return F.flatten(F.transform(placed, lambda c: F.transform(spans(c["text"]), lambda s: F.struct(
        (s["start"] + c["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + c["at"]).alias("end"),
        s["kind"].alias("kind")))))


def pattern_spans(text: Column) -> Column:
    """The spans of all three patterns, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, kind, rank, *p) for rank, (kind, p) in enumerate(PATTERNS.items())]))


def token_spans(text: Column) -> Column:
    """The long tokens that the Markov models judge."""
    return _spans(F.coalesce(text, F.lit("")), "markov", len(PATTERNS), TOKEN)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` and its own lambdas use it."""
    return F.transform(F.array(value), then)[0]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _cut(text: Column, span: Column) -> Column:
    return F.substr(text, span["start"] + 1, span["end"] - span["start"])


def labelled_tokens(documents: DataFrame) -> DataFrame:
    """Every long token of a corpus as ``token`` and ``is_secret`` (it lies in a pattern's span)."""
    texts = documents.select(F.explode(chunks(F.col("text"))).alias("text"))
    labelled = texts.select(_once(pattern_spans(F.col("text")), lambda known: F.transform(
        token_spans(F.col("text")), lambda t: F.struct(
            _cut(F.col("text"), t).alias("token"), _overlaps(t, known).alias("is_secret")))).alias("tokens"))
    return labelled.select(F.explode_outer("tokens").alias("t")).where("t is not null").select("t.token", "t.is_secret")


def train_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios, secret to ordinary, of every pair of successive characters.

    ``samples`` has ``token`` and ``is_secret``.  Pairs are counted in Spark; the driver
    gets at most one number per pair and label.  Without samples all ratios are zero.
    """
    pair = F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token") - 1), lambda i: _pair_code(F.col("token"), i))).alias("pair")
    counts = {(r.is_secret, r.pair): r.n for r in samples.where("length(token) > 1").select("is_secret", pair)
              .groupBy("is_secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = [0.0] * CODES**2
    for first in range(CODES):
        row = range(first * CODES, (first + 1) * CODES)
        total = {label: sum(counts.get((label, p), 0) for p in row) for label in (True, False)}
        for p in row:
            secret, ordinary = (math.log((counts.get((label, p), 0) + smoothing) / (total[label] + smoothing * CODES))
                                for label in (True, False))
            table[p] = secret - ordinary
    return table


def _pair_code(token: Column, at: Column) -> Column:
    code = lambda i: F.instr(F.lit(ALPHABET), F.substr(token, i, F.lit(1)))
    return code(at) * CODES + code(at + 1)


def secret_spans(text: Column, ratios: list[float], min_log_ratio: float = 10.0) -> Column:
    """``chunk_spans`` of a text of any length."""
    return _in_chunks(text, lambda chunk: chunk_spans(chunk, ratios, min_log_ratio))


def chunk_spans(text: Column, ratios: list[float], min_log_ratio: float = 10.0) -> Column:
    """Spans of all secrets in a text: those of the patterns, and tokens that look random.

    A token that overlaps a pattern's span is not listed again.  ``min_log_ratio`` is the
    least log-likelihood ratio of a random token.  A null text has no spans.
    """
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    ratio = lambda token: F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, _pair_code(token, i)))
    random = lambda known: F.filter(
        token_spans(text), lambda t: ~_overlaps(t, known) & (ratio(_cut(text, t)) >= min_log_ratio))
    return _once(pattern_spans(text), lambda known: F.array_sort(F.concat(known, random(known))))


def masked(text: Column, spans: Column, mask: str = "[redacted]") -> Column:
    """The text with every span replaced; overlapping spans become one mask."""
    walk = lambda spans: F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
                s["end"].alias("at"),
                F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("out"))),
        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text))))
    return _once(spans, lambda found: F.when(F.size(found) > 0, walk(found)).otherwise(text))


def find_secrets(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, the spans of its secrets.

    Without ``ratios`` the models are trained on the documents' own long tokens.
    """
    ratios = train_markov(labelled_tokens(documents)) if ratios is None else ratios
    return documents.select("doc_id", secret_spans(F.col("text"), ratios).alias("found"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked; ``n_chars``, if there, follows the text.

    All rows and columns stay, and texts without secrets stay as they are.
    """
    ratios = train_markov(labelled_tokens(documents))
    parts = F.transform(chunks(F.col("text")), lambda chunk: masked(chunk, chunk_spans(chunk, ratios)))
    clean = documents.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(parts, "")))
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else clean


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: counts per pattern, a digest of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("found", lambda s: s["rank"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(text(known).cast("binary"), 256).alias("base_sha256"),
                        text(F.col("found")).alias("spans"))

"""Token counts of whole texts, with a cache so that no content is encoded twice.

A text's key is the digest of its normalised content, together with the digest of
the tokenizer's file.  Texts whose key is in the cache take the stored count.  Of the
others, each distinct content is encoded once and its count is appended to the cache.

Every append writes a new folder, and an entry depends on its key alone.  So jobs may
append at the same time, and what a stopped job leaves behind is still right.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload, splittable

CACHE_SCHEMA = "digest binary, n_tokens long"
CACHE_CONF = "spark.starweave.token.cache"
#: Distinct words whose counts a Python worker remembers (some 100 MB).
WORDS_REMEMBERED = 500_000


def normalised(text: bytes) -> bytes:
    """The text's words with single blanks between them, A-Z in lower case.

    For a tokenizer that ignores case and white space the count stays the same.
    Special tokens do heed case, so a text that may hold one keeps its own.
    """
    joined = b" ".join(text.split())
    return joined if b"<|" in joined else joined.lower()


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> tuple[Tokenizer, dict[bytes, int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a worker has one core
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_batch(contents: list[bytes], tokenizer: Tokenizer, known: dict[bytes, int]) -> list[int]:
    """Tokens of each text, as the sum over its words.

    Words that recur are encoded once each and remembered; a text's other words are
    encoded together.
    """
    sizes = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    texts = [c.split() for c in contents]
    times = Counter()
    for words in texts:
        times.update(words)
    if len(known) + len(times) > WORDS_REMEMBERED:
        known.clear()
    recurring = [w for w, n in times.items() if n > 2 and w not in known]
    known.update(zip(recurring, sizes([w.decode("utf-8", "replace") for w in recurring])))
    others = sizes([b" ".join([w for w in words if w not in known]).decode("utf-8", "replace") for words in texts])
    return [sum([known[w] for w in words if w in known]) + rest for words, rest in zip(texts, others)]


def read_cache(spark: SparkSession, folder: str) -> DataFrame | None:
    """All stored counts of one tokenizer, one row per digest, or None before the first append."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(f"{folder}/counts-*")
    except AnalysisException:
        return None
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the ``tokenizers`` library for the whole text, without added
    special tokens, truncation or padding.  ``tokenizer_file`` must hold a tokenizer
    that ignores case and drops white space, so that words can be encoded apart.  Null
    texts count as empty.  Repeated rows each get a row, and a ``doc_id`` may be null.
    Other columns of the input are not read.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    folder = f"{cache_dir.rstrip('/')}/{hashlib.sha256(definition).hexdigest()[:16]}"
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.blake2b(normalised(t.as_py()), digest_size=16).digest() for t in texts], pa.binary())

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        tokenizer, known = _tokenizer(shared.value)
        contents, counts = [normalised(t.as_py()) for t in texts], []
        for at in range(0, len(contents), 2000):
            counts += count_batch(contents[at:at + 2000], tokenizer, known)
        return pa.array(counts, pa.int64())

    texts = documents.select("doc_id", text_bytes().alias("text"))
    keyed = save_and_reload(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                         digest("text").alias("digest")))
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    stored = read_cache(spark, folder)
    if stored is not None:
        missing = missing.join(stored, "digest", "left_anti")
    # The small side is hashed, so that the texts are shuffled once and never sorted.
    chosen = missing.select("first_id").distinct().hint("shuffle_hash")
    new = texts.join(chosen, texts.doc_id.eqNullSafe(chosen.first_id), "left_semi")
    new.select(digest("text").alias("digest"), tokens("text").alias("n_tokens")).write.parquet(
        f"{folder}/counts-{uuid.uuid4().hex}")
    return keyed.join(splittable(read_cache(spark, folder)), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of all documents under the lower-casing word BPE with 49,408 ids.

    The cache lies in the folder that ``spark.starweave.token.cache`` names, else in
    one per source folder under ``spark.sql.warehouse.dir``.
    """
    cache = spark.conf.get(CACHE_CONF, None)
    if not cache:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        cache = f"{base}/starweave/token-counts/{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}"
    return count_tokens(read_table(spark, source_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cache)

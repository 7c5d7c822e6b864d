"""Token counts compared with the library's own, on odd texts."""

import os
import tempfile

from tokenizers import Tokenizer

from starweave.llm.token_counts import count_tokens, read_cache

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, "  \n", "Hello hello  WORLD's don't", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ΑΣ ας İıſ ß ẞ",
         "é ́x å b c", "x\x1cy \x0b z\x00", "1234 5.6e7 !!?? --", "日本語 текст 👩‍👩‍👧", "long" * 9000,
         "word " * 30_000, "Hello HELLO world's  don't"]


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(FILE)
    cache = tempfile.mkdtemp()
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(3, "other text, same id", 7), (None, "no id", 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    expected = sorted((str(i), len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 2048)
                      for i, t, _ in rows)
    for _ in range(2):  # the second time all from the cache
        out = count_tokens(docs, FILE, cache)
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in out.collect()) == expected
    assert count_tokens(docs.limit(0), FILE, cache).count() == 0


def test_only_missing_content_is_encoded(spark):
    cache = tempfile.mkdtemp()
    docs = spark.createDataFrame([(1, "a b"), (2, " A  B "), (3, "c")], "doc_id long, text string")
    count_tokens(docs, FILE, cache).count()
    folder = os.path.join(cache, os.listdir(cache)[0])
    stored = lambda: spark.read.parquet(f"{folder}/counts-*").count()
    assert stored() == 2 == read_cache(spark, folder).count()
    count_tokens(docs.union(spark.createDataFrame([(4, "C"), (5, "d")], docs.schema)), FILE, cache).count()
    assert stored() == 3

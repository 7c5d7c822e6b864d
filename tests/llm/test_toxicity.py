"""Toxicity on made-up abusive and clean texts, and held-out accuracy on labelled documents."""

import os
import random
import zlib

from starweave.llm import toxicity
from starweave.llm.tables import read_table
from starweave.llm.toxicity import learn_stems, score_documents, without_toxic

INSULTS = ["idiot", "scum", "pathetic", "zorbling"]  # the last is in no lexicon and must be learned


def corpus(spark, toxic_share=5):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"word{rng.randrange(200)}" for _ in range(rng.choice([3, 40, 400]))]
        toxic = toxic_share and i % toxic_share == 0
        if toxic:
            words.insert(1, INSULTS[i // 5 % 4])
        rows.append((i, " ".join(words), "other"))
        if i % 2 or toxic:
            labels.append((i, int(bool(toxic))))
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_known_and_learned_words(spark):
    docs, labels = corpus(spark)
    out = score_documents(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in out) and len(out) == 600
    assert {r.held_out for r in out} == {True, False}
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 480


def test_odd_rows_and_corpora(spark):
    docs, labels = corpus(spark, toxic_share=0)
    odd = spark.createDataFrame([(900, None, ""), (901, "", ""), (None, "You IDIOT, you idiot", ""), (1, "same id", ""),
                                 (902, "ok " * 100_000, ""), (903, "ENCULÉ", "")], docs.schema)
    more = labels.union(spark.createDataFrame([(None, 1), (5, None), (1, 1), (1, 0)], labels.schema))
    out = score_documents(docs.union(odd), more).collect()
    assert len(out) == 606 and {r.doc_id for r in out if r.predicted} == {None, 903}
    assert all(0 <= r.score <= 1 for r in out)
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels")
    scored = score_documents(read_table(spark, folder, "documents"), labels).where("held_out").join(labels, "doc_id")
    rows = scored.where("toxic is not null").select("toxic", "predicted").collect()
    right = sum(r.toxic == r.predicted for r in rows) / len(rows)
    assert right >= 0.97 and sum(r.predicted and r.toxic for r in rows) >= 0.75 * sum(r.toxic for r in rows)


def test_texts_that_share_a_word_are_not_copies(spark):
    """The texts and the word of abuse are made up for the test."""
    words = sorted((f"w{i}" for i in range(3000)), key=lambda w: zlib.crc32(w.encode()))
    texts = [(i, f"{words[0]} {words[2 * i + 1]} {words[2 * i + 2]}" + " zorgblat" * (i < 40), int(i < 40)) for i in range(400)]
    texts += [(1000 + i, f"{words[0]} copied qwertzy", 1) for i in range(40)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    learned = learn_stems(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert any("zorgblat".startswith(s) for s in learned) and not any("qwertzy".startswith(s) for s in learned)


def test_threats_are_found_in_any_case():
    # Made up for the test.
    threat = 1 << (len(toxicity.LEXICON) + 1 + toxicity.PATTERNS.index("threat"))
    for text in ("Kill Yourself", "I Will Kill You", "i'll hurt you", "HOPE YOU DIE"):
        assert toxicity.outcome(text.encode(), toxicity.Abuse(()))[0] & threat, text
    assert not toxicity.outcome(b"I will thank you", toxicity.Abuse(()))[0]


def test_all_telling_stems_are_learned(spark):
    """Made up for the test: more than a hundred abusive words that no lexicon has."""
    rng = random.Random(8)
    insults = sorted({"".join(rng.choices("bdfgklmnprstvz", k=6)) for _ in range(160)})
    rows = [(i, f"word{i % 50} " + (insults[i // 4 % len(insults)] if i % 4 == 0 else "fine")) for i in range(len(insults) * 80)]
    docs = spark.createDataFrame([(i, f"{t} u{i}") for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    stems = learn_stems(docs, labels)
    assert len(stems) > 100 and all(any(w.startswith(s) for s in stems) for w in insults)

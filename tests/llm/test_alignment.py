"""Token alignment against a plain walk over both tokenizers' whole-text results."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starweave.llm.alignment import align_tokens, byte_alphabet

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Made up for the test.
TEXTS = [
    "The quick brown fox  jumps over the lazy dog.", "the dog's tail, isn't it?\n\n  Yes\tno ", " leading and trailing  ",
    "Übergrößenträger naïve café 東京 🙂 x", None, "", "\n", "   ", "a▁b", "<|endoftext|> <s> </s> <0x41>", "nul\x00byte 　wide space",
    "The quick brown fox  jumps over the lazy dog.", "x" * 5000 + " " + "word " * 3000,
]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    letters = byte_alphabet()
    rows, documents = [], Counter()
    for text in texts:
        links, groups = [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            raw = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in ((i, b.id_to_piece(i)) for i in ids[1])]]
            if b"".join(raw[0]) == b"".join(raw[1]) == (" " + text).encode():
                spans = []
                for side in (0, 1):
                    at, found = 0, []
                    for i, t in zip(ids[side], raw[side]):
                        found.append((at, at + len(t), i))
                        at += len(t)
                    spans.append(found)
                first = 0
                for start, end, i in spans[0]:
                    while spans[1][first][1] <= start:
                        first += 1
                    k = first
                    while k < len(spans[1]) and spans[1][k][0] < end:
                        links.append((i, spans[1][k][2]))
                        k += 1
                cut = 0
                for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
                    groups.append("|".join(",".join(str(i) for s, e, i in side if cut <= s and e <= end) for side in spans)
                                  if len(text) < 1000 else "")
                    cut = end
        documents.update(set(links))
        rows.append((links, groups))
    best = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    return [(len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), len(groups),
             ";".join(groups)) for links, groups in rows]


@pytest.mark.parametrize("partitions", [1, 4])
def test_alignment_equals_a_walk_over_whole_texts(spark, partitions):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links string").repartition(partitions)
    found = {r.doc_id: r for r in align_tokens(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)).collect()}
    assert len(found) == len(TEXTS)
    for i, (links, best, total, n_groups, groups) in enumerate(brute_force(TEXTS)):
        row = found[i]
        assert (row.n_links, row.n_best, row.count_sum, row.n_groups) == (links, best, total, n_groups), TEXTS[i]
        if len(TEXTS[i] or "") < 1000:
            assert row.groups == groups


def test_texts_without_tokens_and_an_empty_table(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    docs = spark.createDataFrame([(None, None), (1, "a▁b"), (1, "a▁b")], "doc_id long, text string")
    rows = align_tokens(docs, *files, digest=True).collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert align_tokens(docs.limit(0), *files).count() == 0

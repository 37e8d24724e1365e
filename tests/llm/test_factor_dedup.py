"""Passage removal against a direct reading of its rule."""

import random
import re
from collections import Counter

from reviewlens.llm.factor_dedup import remove_repeated_passages


def by_rule(rows, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = [False] * len(w)
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append((doc, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=str)


def test_matches_the_rule_on_odd_rows(frame):
    rnd = random.Random(4)
    vocabulary = ["a", "b", "é", "ñandú", "x y", "日本", "c."]
    passage = [rnd.choice(vocabulary) for _ in range(30)]
    rows = [(None, "a b c"), (1, None), (2, ""), (3, " \n\t"), (4, "a a a a a a a a"), (4, "a a a a a a a a")]
    for i in range(10, 90):
        text = [rnd.choice(vocabulary) + str(rnd.randrange(50)) for _ in range(rnd.randrange(40))]
        cut = rnd.randrange(len(text) + 1)
        start = rnd.randrange(20)
        text[cut:cut] = passage[start:start + rnd.randrange(15)]
        rows.append((i, "".join(w + rnd.choice([" ", "  ", "\n", "\t\r"]) for w in text)))
    got = remove_repeated_passages(frame(rows, "doc_id long, text string"), min_words=6)
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()), key=str)
    assert got == by_rule(rows, 6)
    assert any(r[2] for r in got) and any(r[1] and not r[2] for r in got)


def test_spans_clashing_columns_and_empty_table(frame):
    rows = [(1, "q w e r t y", 5, "x"), (2, "z q w e r", 6, "y")]
    docs = frame(rows, "doc_id long, text string, block int, spans string")
    got = {r.doc_id: r.spans for r in remove_repeated_passages(docs, min_words=4).collect()}
    assert got == {1: [[0, 4]], 2: [[1, 5]]}
    assert remove_repeated_passages(docs.limit(0), min_words=4).count() == 0

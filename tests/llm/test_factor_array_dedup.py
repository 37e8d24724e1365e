"""Removal of later copies against a direct reading of its rule."""

import random

from reviewlens.llm.factor_array_dedup import remove_later_copies


def by_rule(rows, width):
    texts = [(d, (t or "").encode()) for d, t in rows]
    rank = lambda d: (d is None, d or 0)
    first = {}
    for d, t in texts:
        for i in range(len(t) - width + 1):
            s = t[i:i + width]
            first[s] = min(first.get(s, rank(d)), rank(d))
    out = []
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if first[t[i:i + width]] < rank(d):
                gone[i:i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def test_matches_the_rule_on_odd_rows(frame):
    rnd = random.Random(7)
    letters = "abcdé ñ日"
    passages = ["".join(rnd.choice(letters) for _ in range(60)) for _ in range(3)]
    rows = [(None, passages[0]), (None, passages[0] + "x"), (-5, None), (-4, ""), (3, "aaaaaaaaaaaaaaaaaaaaaaaaaa"),
            (2, "a" * 40), (9, "ab" * 30), (1, "ab" * 20), (8, passages[1]), (8, passages[1])]
    for i in range(10, 120):
        text = "".join(rnd.choice(letters) for _ in range(rnd.randrange(80)))
        p, a = rnd.choice(passages), rnd.randrange(30)
        piece = list(p[a:a + rnd.randrange(40)])
        if piece and rnd.random() < 0.5:
            piece[rnd.randrange(len(piece))] = "Z"
        cut = rnd.randrange(len(text) + 1)
        rows.append((rnd.randrange(10 ** 12), text[:cut] + "".join(piece) + text[cut:]))
    for width in (12, 5):
        got = remove_later_copies(frame(rows, "doc_id long, text string"), min_bytes=width)
        got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()), key=str)
        assert got == by_rule(rows, width)


def test_clashing_columns_and_empty_table(frame):
    docs = frame([(1, "0123456789", 1, "k"), (2, "x0123456789y", 2, "k")],
                 "doc_id long, text string, block int, kept string")
    got = {r.doc_id: bytes(r.kept) for r in remove_later_copies(docs, min_bytes=10).collect()}
    assert got == {1: b"0123456789", 2: b"xy"}
    assert remove_later_copies(docs.limit(0), min_bytes=10).count() == 0

"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from reviewlens.llm import minmax_dedup
from reviewlens.operators.components import components


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def by_rule(rows):
    sets = [(d, shingles(t)) for d, t in rows]
    group = {d: d for d, _ in sets if d is not None}
    for _ in rows:
        before = dict(group)
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return sorted(((d, len(s), group.get(d), d is None or group[d] == d) for d, s in sets), key=str)


def test_matches_all_pairs_on_odd_rows(frame, monkeypatch):
    rnd = random.Random(3)
    rows = [(None, "a b c"), (1, None), (2, ""), (3, "a b c"), (4, "A b C"), (5, "x"), (-9, " \n")]
    for start in range(100, 1300, 100):
        base = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([6, 30, 90]))]
        for i in range(rnd.randrange(1, 12)):
            text = list(base)
            for _ in range(rnd.randrange(4)):
                text[rnd.randrange(len(text))] = f"E{rnd.randrange(9)}"
            rows.append((start + i, " ".join(text)))
    docs = frame(rows, "doc_id long, text string")
    want = by_rule(rows)
    assert sorted(map(tuple, minmax_dedup.near_duplicate_groups(docs).collect()), key=str) == want
    monkeypatch.setattr(minmax_dedup, "CELL_TEXTS", 4)  # families cut into many cells
    assert sorted(map(tuple, minmax_dedup.near_duplicate_groups(docs).collect()), key=str) == want
    assert len({r[2] for r in want}) < len(want) - 10


def test_overlap_counts_of_large_families():
    rnd = np.random.default_rng(1)
    sets = [np.unique(rnd.choice(2000, size=rnd.integers(1, 90))).astype(np.uint64) for _ in range(200)]
    sets += [np.unique(np.append(s, np.arange(5, dtype=np.uint64))) for s in sets]
    got = minmax_dedup._overlaps(sets)
    for i in range(0, 400, 7):
        for j in range(0, 400, 11):
            if i != j:
                assert got[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_components_of_chains_and_stars(frame):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (300, 200)]
    got = {r.node: r.component for r in components(frame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 300: 200}


def test_regular_words_stay_apart(frame):
    # Letters in Thue-Morse order and their mirror image collide in polynomial hashes modulo a power of two.
    order = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]
    got = minmax_dedup.near_duplicate_groups(frame(list(enumerate(words)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {0: 0, 1: 1}


def test_empty_table(frame):
    assert minmax_dedup.near_duplicate_groups(frame([], "doc_id long, text string, node int")).count() == 0

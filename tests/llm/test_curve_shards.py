"""Curve neighbours, and the law of the shards."""

import itertools
import zlib
from collections import defaultdict

import numpy as np

from reviewlens.llm.curve_shards import curve_index, shard_documents


def test_the_curve_visits_every_cell_and_steps_to_neighbours():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        path = cells[np.argsort(index)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_even_gapless_shards_on_odd_rows(frame):
    rows = [(i, "same text" if i % 3 else "x" * i, "en", None if i % 5 else "hot", "y") for i in range(207)]
    rows += [(None, None, None, None, None), (5, "", "", "", ""), (5, "", "", "", "")]
    got = shard_documents(frame(rows, "doc_id long, text string, lang string, source string, curve string"), 8)
    shards = defaultdict(list)
    for r in got.collect():
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    sizes = [len(s) for s in shards.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    want = sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t, *_ in rows)
    assert sorted((r.size, r.text_crc32) for s in shards.values() for r in s) == want


def test_readers_can_skip_shards_by_any_column(frame):
    rows = [(i, "word " * (i * 7 % 50), f"l{i % 3}", f"s{i * 31 % 16:02}") for i in range(4000)]
    docs = frame(rows, "doc_id long, text string, lang string, source string")
    of = {r.doc_id: r.shard for r in shard_documents(docs, 40).collect()}
    for column in (2, 3):
        held = defaultdict(set)
        for row in rows:
            held[of[row[0]]].add(row[column])
        needed = [sum(min(h) <= value <= max(h) for h in held.values()) for value in {r[column] for r in rows}]
        assert max(needed) <= 24, needed


def test_fewer_rows_than_shards_and_empty_table(frame):
    docs = frame([(1, "a", "en", "s"), (2, "b", "en", "s")], "doc_id long, text string, lang string, source string")
    assert sorted((r.shard, r.slot) for r in shard_documents(docs, 5).collect()) == [(0, 0), (1, 0)]
    assert shard_documents(docs.limit(0), 5).count() == 0

"""Removal of later copies of byte strings by longest-previous-factor values.

A byte string is removed where the longest previous factor at its start, that
is the longest string there which also starts in an earlier document, has
``min_bytes`` or more bytes.  In suffix order equal strings stand side by
side, so the previous smaller position of a suffix is its earlier match.

Ordering every suffix of the collection would cost many times its size, so
suffixes are ordered in two steps, by fingerprints of their first bytes:

1. Positions are gathered into runs that share the same rarest short string
   (the smallest fingerprint within ``min_bytes``).  A run whose whole
   surroundings occur in an earlier document is a copy throughout.
2. Only where the same short string has different surroundings, at the edges
   of copied passages and near edits, is every single position ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.blocks import block_count, pack, slice_bounds, text_slices, unpack
from reviewlens.llm.textblocks import Fingerprints, byte_codes, covered, text_buffer

MIN_BYTES = 50
#: Text bytes in a block; a task holds some 60 bytes of working data for each.
BLOCK_BYTES = 4 << 20
_LAST = (1 << 63) - 1


@dataclass
class _Runs:
    """Consecutive positions of one text with the same rarest short string."""

    seed: np.ndarray      # fingerprint of that string
    around: np.ndarray    # fingerprint of all bytes that the run's strings cover
    start: np.ndarray     # first position, in the block's bytes
    length: np.ndarray    # number of positions
    owner: np.ndarray     # row of the text, in id order


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by the first one's position."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[_Runs, list]:
    """The runs of a block and, per slice, (first byte, fingerprints) for single positions."""
    seed_length = max(1, 2 * length // 5)
    found, slices = [], []
    for first, last in text_slices(offsets, 1 << 20):
        base, own = offsets[first], offsets[first:last + 1] - offsets[first]
        codes = Fingerprints(byte_codes(data[base:offsets[last]]))
        slices.append((base, codes))
        if own[-1] < length:
            continue
        rarest = _sliding_min(codes.windows(seed_length), length - seed_length + 1)
        n = len(rarest)
        long = np.flatnonzero(np.diff(own) >= length)
        opens = np.zeros(n + 1, dtype=bool)
        opens[1:n] = rarest[1:] != rarest[:-1]
        opens[own[long]] = True
        opens[own[long + 1] - length + 1] = True  # the first position too near its text's end
        start = np.flatnonzero(opens)
        end = np.append(start[1:], n)
        owner = np.searchsorted(own, start, side="right") - 1
        inside = (start < n) & (start + length <= own[np.minimum(owner + 1, len(own) - 1)])
        start, end, owner = start[inside], end[inside], owner[inside]
        found.append((rarest[start], codes.ranges(start, end - 1 + length), start + base,
                      end - start, owner + first))
    if not found:
        empty = np.zeros(0, dtype=np.int64)
        return _Runs(empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty), slices
    return _Runs(*map(np.concatenate, zip(*found))), slices


def _positions(runs: _Runs, chosen: np.ndarray, slices: list, length: int):
    """(position, fingerprint, owner) of every position of the chosen runs."""
    start, count = runs.start[chosen], runs.length[chosen]
    skipped = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(start - skipped, count)
    prints, bases = np.zeros(len(at), dtype=np.uint64), [b for b, _ in slices]
    edges = np.append(np.searchsorted(at, bases), len(at))
    for (base, codes), a, b in zip(slices, edges[:-1], edges[1:]):
        if b > a:
            prints[a:b] = codes.ranges(at[a:b] - base, at[a:b] - base + length)
    return at, prints, np.repeat(runs.owner[chosen], count)


def _earlier_here(which: np.ndarray, ranks: np.ndarray, n: int) -> np.ndarray:
    """Whether an equal string starts in a text of smaller rank within the block."""
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, which, ranks)
    return lowest[which] < ranks


def _in_id_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows by id, and each row's rank; equal ids share a rank."""
    table = table.sort_by([("rank_id", "ascending")])
    ids = table["rank_id"].to_numpy()
    return table, np.cumsum(np.append(0, ids[1:] != ids[:-1])) if len(ids) else ids


class _Block:
    """One block's runs with what the index says of them."""

    def __init__(self, table: pa.Table, length: int, slices: int):
        self.table, self.rank = _in_id_order(table)
        self.data, self.offsets = text_buffer(self.table["text"])
        self.runs, self.slices = _runs(self.data, self.offsets, length)
        self.keys, index, self.which_key = np.unique(
            self.runs.around, return_index=True, return_inverse=True)
        self.seeds, index, self.which_seed, count = np.unique(
            self.runs.seed[index], return_index=True, return_inverse=True, return_counts=True)
        # A seed with one surrounding here names it; the index compares it with other blocks'.
        self.sole, self.many = self.keys[index], count > 1
        self.which_seed = self.which_seed[self.which_key]
        self.key_edges = slice_bounds(self.keys, slices)
        self.seed_edges = slice_bounds(self.seeds, slices)

    def judge(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """(runs that are copies throughout, runs whose positions must be ordered singly)."""
        earlier = np.zeros(len(self.keys), dtype=bool)
        varied = np.zeros(len(self.seeds), dtype=bool)
        for i, a, b in zip(*(answers[c].to_pylist() for c in ("slice", "earlier", "varied"))):
            if b is not None:
                _fill(earlier, self.key_edges, i, a)
                _fill(varied, self.seed_edges, i, b)
        copied = earlier[self.which_key] | _earlier_here(
            self.which_key, self.rank[self.runs.owner], len(self.keys))
        return copied, varied[self.which_seed] & ~copied


def _fill(flags: np.ndarray, edges: np.ndarray, i: int, packed: bytes) -> None:
    flags[edges[i]:edges[i + 1]] = unpack(packed, edges[i + 1] - edges[i])


def _questions(block: int, *columns: tuple[str, np.ndarray, np.ndarray]) -> pa.Table:
    """A row for each slice that any (name, values, slice edges) has values for."""
    used = np.flatnonzero(sum(np.diff(edges) for _, _, edges in columns))
    return pa.table({
        "slice": pa.array(used, pa.int32()),
        "block": pa.array(np.full(len(used), block), pa.int32()),
    } | {name: pa.array([values[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary())
         for name, values, edges in columns})


def _ask_runs(length: int, slices: int):
    def ask(table: pa.Table) -> pa.Table:
        own = _Block(table, length, slices)
        return _questions(
            table["block"][0].as_py(), ("keys", own.keys, own.key_edges),
            ("seeds", own.seeds.astype(np.uint32), own.seed_edges),
            ("sole", own.sole.astype(np.uint32), own.seed_edges),
            ("many", own.many, own.seed_edges))
    return ask


def _previous_smaller(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix order, which entries have an equal one at a smaller position)."""
    order = np.argsort(keys, kind="stable")
    has = np.zeros(len(keys), dtype=bool)
    has[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return order, has


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(k, dtype=kind) for k in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _order_runs(table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    keys, edges = _joined(table["keys"], np.uint64)
    _, earlier = _previous_smaller(keys)
    seeds, seed_edges = _joined(table["seeds"], np.uint32)
    sole, many = (_joined(table[c], kind)[0] for c, kind in (("sole", np.uint32), ("many", bool)))
    # Seeds are cut to 32 bits: two that agree by chance only cause closer looks.
    _, index, which = np.unique(seeds, return_index=True, return_inverse=True)
    varied = np.bincount(which[many | (sole != sole[index][which])], minlength=len(index)) > 0
    return pa.table({"block": table["block"], "slice": table["slice"],
                     "earlier": _packed(earlier, edges), "varied": _packed(varied[which], seed_edges)})


def _packed(flags: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.array([pack(flags[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())


def _ask_positions(length: int, slices: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(table, length, slices)
        _, single = own.judge(answers)
        _, prints, _ = _positions(own.runs, single, own.slices, length)
        keys = np.unique(prints)
        return _questions(table["block"][0].as_py(), ("keys", keys, slice_bounds(keys, slices)))
    return ask


def _order_positions(table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    keys, edges = _joined(table["keys"], np.uint64)
    _, earlier = _previous_smaller(keys)
    return pa.table({"block": table["block"], "slice": table["slice"],
                     "earlier": _packed(earlier, edges),
                     "varied": pa.nulls(len(table), pa.binary())})


def _remove(length: int, slices: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(table, length, slices)
        copied, single = own.judge(answers)
        at, prints, owner = _positions(own.runs, single, own.slices, length)
        keys, which = np.unique(prints, return_inverse=True)
        edges, earlier = slice_bounds(keys, slices), np.zeros(len(keys), dtype=bool)
        for i, a, b in zip(*(answers[c].to_pylist() for c in ("slice", "earlier", "varied"))):
            if b is None:
                _fill(earlier, edges, i, a)
        at = at[earlier[which] | _earlier_here(which, own.rank[owner], len(keys))]
        starts = np.append(own.runs.start[copied], at)
        ends = np.append((own.runs.start + own.runs.length)[copied] - 1, at) + length
        offsets, n = own.offsets, len(own.data)
        gone = covered(n, starts, ends)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first_bytes = offsets[:-1][np.diff(offsets) > 0]
        opens[first_bytes] = gone[first_bytes]
        removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, opens))
        kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(offsets - removed), pa.py_buffer(own.data[~gone])])
        return pa.table({
            "doc_id": own.table["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "n_spans": pa.array(np.diff(spans), pa.int64()), "kept": kept.cast(pa.binary())})
    return remove


def _deal_in_id_order(rows: DataFrame, n: int) -> DataFrame:
    """Adds ``block``: ranges of ids with about equal numbers of rows."""
    shares = [i / n for i in range(1, n)]
    cuts = np.unique((shares and rows.select(F.percentile_approx("rank_id", shares, 20 * n)).first()[0]) or [])

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right"))

    return rows.withColumn("block", block("rank_id"))


def remove_later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the bytes that an earlier document already has.

    A byte is removed if it lies in a string of ``min_bytes`` UTF-8 bytes that
    also starts in a document with a smaller id; overlaps count, matches never
    cross documents, and strings are judged on the input.  So the first copy
    of every passage stays.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, as binary, since a cut
    may fall inside a character).  A null text has no bytes.  Ids are whole
    numbers; rows with equal ids are not earlier than each other, and a null
    id comes last.  Other columns of ``docs`` take no part.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)).alias("rank_id"))
    n = block_count(rows, "text", block_bytes)
    blocks = _deal_in_id_order(rows, n)
    answer = "block int, slice int, earlier binary, varied binary"
    runs = (blocks.groupBy("block")
            .applyInArrow(_ask_runs(min_bytes, n), "slice int, block int, keys binary, seeds binary, "
                                                   "sole binary, many binary")
            .groupBy("slice").applyInArrow(_order_runs, answer))
    positions = (blocks.groupBy("block").cogroup(runs.groupBy("block"))
                 .applyInArrow(_ask_positions(min_bytes, n), "slice int, block int, keys binary")
                 .groupBy("slice").applyInArrow(_order_positions, answer))
    return blocks.groupBy("block").cogroup(runs.unionAll(positions).groupBy("block")).applyInArrow(
        _remove(min_bytes, n),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def later_copy_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes strings of 50 bytes or more that an earlier row of ``documents`` has; digests the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_later_copies(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

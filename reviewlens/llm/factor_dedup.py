"""Removal of repeated passages by relative Lempel-Ziv parsing.

The collection is its own reference: it is cut into blocks, and every block's
word windows are indexed.  Each document is then parsed greedily from left to
right against the index.  A factor opens at the first word whose window of
``min_words`` words starts anywhere else in the collection, and grows word by
word as long as the next window is indexed too; where one reference passage
ends inside the factor, the windows across that boundary are looked up like
any other.  The words of a factor are a duplicate span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.blocks import (
    BLOCK_BYTES, block_count, pack, slice_bounds, string_array, text_slices, unpack)
from reviewlens.llm.textblocks import Words, covered, text_buffer

MIN_WORDS = 35


def _parsed(texts: pa.ChunkedArray, width: int):
    """Per slice of texts: (first text, its words, first words of windows), and all window fingerprints."""
    data, offsets = text_buffer(texts)
    parts, prints = [], []
    for first, last in text_slices(offsets):
        words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        at, found = words.windows(width)
        parts.append((words, at))
        prints.append(found)
    return parts, np.concatenate(prints) if prints else np.zeros(0, dtype=np.uint64)


def _index_block(width: int, slices: int):
    def index(table: pa.Table) -> pa.Table:
        _, prints = _parsed(table["text"], width)
        keys, counts = np.unique(prints, return_counts=True)
        edges = slice_bounds(keys, slices)
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "slice": pa.array(used, pa.int32()),
            "block": pa.array(np.full(len(used), table["block"][0].as_py()), pa.int32()),
            "keys": pa.array([keys[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary()),
            "twice": pa.array([pack(counts[edges[i]:edges[i + 1]] > 1) for i in used], pa.binary()),
        })
    return index


def _look_up(table: pa.Table) -> pa.Table:
    """Which fingerprints of each block start at two places or more."""
    keys = [np.frombuffer(k, dtype=np.uint64) for k in table["keys"].to_pylist()]
    every = np.concatenate(keys)
    order = np.argsort(every)
    same = every[order[1:]] == every[order[:-1]]
    shared = np.zeros(len(every), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    answers, at = [], 0
    for own, twice in zip(keys, table["twice"].to_pylist()):
        answers.append(pack(shared[at:at + len(own)] | unpack(twice, len(own))))
        at += len(own)
    return pa.table({"block": table["block"], "slice": table["slice"],
                     "repeated": pa.array(answers, pa.binary())})


def _factor_block(width: int, slices: int):
    def factor(docs: pa.Table, answers: pa.Table) -> pa.Table:
        parts, prints = _parsed(docs["text"], width)
        keys, which = np.unique(prints, return_inverse=True)
        edges = slice_bounds(keys, slices)
        repeated = np.zeros(len(keys), dtype=bool)
        for i, packed in zip(answers["slice"].to_pylist(), answers["repeated"].to_pylist()):
            repeated[edges[i]:edges[i + 1]] = unpack(packed, edges[i + 1] - edges[i])
        hits, seen = repeated[which], 0
        n_words, n_removed, spans, texts = [], [], [], []
        for words, at in parts:
            opens = at[hits[seen:seen + len(at)]]
            seen += len(at)
            gone = covered(len(words), opens, opens + width)
            n_words.append(np.diff(words.first))
            removed_before = np.append(0, np.cumsum(gone))
            n_removed.append(np.diff(removed_before[words.first]))
            spans += _spans(gone, words.first)
            texts.append(_kept_text(words, ~gone))
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_words": pa.array(np.concatenate(n_words), pa.int64()),
            "n_removed": pa.array(np.concatenate(n_removed), pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            "text": pa.chunked_array(texts, pa.string()),
        })
    return factor


def _spans(gone: np.ndarray, first: np.ndarray) -> list[list]:
    """[first word, end] of the removed runs of each text, counted within the text."""
    out: list[list] = [[] for _ in range(len(first) - 1)]
    if not gone.any():
        return out
    edge = np.zeros(len(gone) + 1, dtype=bool)
    edge[first] = True  # a run ends with its text
    before = np.append(False, gone)
    after = np.append(gone, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    owner = np.searchsorted(first, starts, side="right") - 1
    for d, s, e in zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist()):
        out[d].append([s, e])
    return out


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    at = np.flatnonzero(kept)
    owner = np.searchsorted(words.first, at, side="right") - 1
    # The separator behind a word goes along unless the word is its text's last one kept.
    joined = np.append(owner[1:] == owner[:-1], False)[:len(at)]
    mask = covered(len(words.data), words.starts[at], words.ends[at] + joined)
    out = words.data[mask]
    out = np.where(np.isin(out, np.array([9, 10, 11, 12, 13], dtype=np.uint8)), np.uint8(32), out)
    return string_array(out, np.append(0, np.cumsum(mask))[words.offsets])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             min_words: int = MIN_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the words of its duplicate factors.

    A word is removed if it lies in ``min_words`` consecutive words that also
    start anywhere else, in another document or the same one; all windows are
    judged on the input.  Words are runs without white space (space and the
    control characters 9 to 13), compared as they are.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (first word and
    end of each removed run) and ``text`` (the kept words joined by one
    space).  A null or empty text has no words and comes back empty.  Rows
    with a null or repeated id are documents of their own.  Other columns of
    ``docs`` take no part.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    n = block_count(rows, "text", block_bytes)
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int"))
    index = blocks.groupBy("block").applyInArrow(
        _index_block(min_words, n), "slice int, block int, keys binary, twice binary")
    answers = index.groupBy("slice").applyInArrow(_look_up, "block int, slice int, repeated binary")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _factor_block(min_words, n),
        f"doc_id {id_type}, n_words bigint, n_removed bigint, spans array<array<bigint>>, text string")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes passages of 35 words or more that occur twice in ``documents``; digests what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")

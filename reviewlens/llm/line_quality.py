"""Quality rules with cross-document line frequency.

Menus, notices and licence lines recur over the pages of a host.  Normalised
lines are hashed and the documents that carry them are counted per host.  A
line above the limit, a share of the host's documents, is boilerplate: it is
taken out of the text, and a document with too few words left is rejected.  Copies of one document count
once, as they are for deduplication to settle.  Copies are documents whose
other lines, without those above the limit, are the same or nearly so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.blocks import text_slices
from reviewlens.llm.textblocks import (
    IS_SPACE, Fingerprints, Words, byte_codes, covered, lower_ascii, mix, text_buffer)
from reviewlens.session import keep

MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20
#: A line is frequent in more than this share of a host's documents, and in more than so many of a small host.
MAX_HOST_SHARE, MAX_DOCUMENTS_PER_HOST = 0.05, 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict, list, list, list]:
    """Counts for each text, and its distinct normalised lines with their words and sketches.

    A line's sketch is the smallest fingerprint of its five-word windows, or
    that of a shorter line as a whole; nearly equal lines mostly share it.
    """
    words, n = Words(data, offsets), len(offsets) - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal content of two texts apart
    at, prints = words.windows(REPEAT_WINDOW)
    _, which, count = np.unique(prints ^ salt[words.owners()[at]], return_inverse=True, return_counts=True)
    twice = at[count[which] > 1]
    repeated = covered(len(words), twice, twice + REPEAT_WINDOW)

    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    raw = Fingerprints(byte_codes(data)).ranges(starts, ends) ^ salt[owner]
    _, index = np.unique(raw, return_index=True)
    copies = np.ones(len(raw), dtype=np.int64)
    copies[index] = 0
    lower = Fingerprints(Words(lower_ascii(data), offsets).hashes)
    plain = lower.ranges(first, last)
    sketch = plain.copy()
    long = np.flatnonzero(last - first >= REPEAT_WINDOW)
    if len(long):
        # Every second range, from a line's first window to its last, counts.
        edges = np.stack([first[long], last[long] - REPEAT_WINDOW + 1], axis=1).ravel()
        windows = np.append(lower.windows(REPEAT_WINDOW), np.uint64(0))
        sketch[long] = np.minimum.reduceat(windows, edges)[::2]
    _, index, which = np.unique(plain ^ salt[owner], return_index=True, return_inverse=True)
    weight = np.bincount(which, weights=last - first, minlength=len(index)).astype(np.int64)
    order = np.argsort(owner[index], kind="stable")
    index, weight = index[order], weight[order]
    edges = np.searchsorted(owner[index], np.arange(1, n))
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(owner, weights=copies, minlength=n).astype(np.int64),
        "n_repeat_words": _per_text(repeated, words.first),
    }
    return (counts, np.split(plain[index].view(np.int64), edges), np.split(weight, edges),
            np.split(sketch[index].view(np.int64), edges))


def _measure_batches(batches):
    for batch in batches:
        data, offsets = text_buffer(batch["text"])
        found = [_measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in text_slices(offsets)]
        if found:
            columns = {name: np.concatenate([f[0][name] for f in found]) for name in found[0][0]}
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "doc_id": batch["doc_id"], "host": batch["host"],
                **{name: pa.array(v, pa.int64()) for name, v in columns.items()},
                "lines": pa.array([x for f in found for x in f[1]], pa.list_(pa.int64())),
                "line_words": pa.array([x for f in found for x in f[2]], pa.list_(pa.int64())),
                "sketches": pa.array([x for f in found for x in f[3]], pa.list_(pa.int64()))})


def _without_boilerplate(batches):
    """Takes the lines whose fingerprints are in ``boilerplate`` out of ``text``."""
    for batch in batches:
        _, offsets = text_buffer(batch["text"])
        for first, last in text_slices(offsets):
            part = batch.slice(first, last - first)
            texts, gone = part["text"].to_pylist(), part["boilerplate"].to_pylist()
            split = {i: texts[i].split("\n") for i, lines in enumerate(gone) if lines}
            data, at = text_buffer(pa.array([line for lines in split.values() for line in lines], pa.string()))
            words = Words(lower_ascii(data), at)
            prints = iter(Fingerprints(words.hashes).ranges(words.first[:-1], words.first[1:]).view(np.int64).tolist())
            for i, lines in split.items():
                drop = set(gone[i])
                texts[i] = "\n".join([line for line in lines if next(prints) not in drop])
            names = [n for n in part.schema.names if n not in ("text", "boilerplate")]
            yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array(texts, pa.string())], names=[*names, "text"])


def judge_quality(docs: DataFrame, host: str = "source", most_documents: int = MAX_DOCUMENTS_PER_HOST,
                  most_share: float = MAX_HOST_SHARE, row: str | None = None, whole: bool = False) -> DataFrame:
    """Counts, a verdict and the text without boilerplate for each row of ``docs`` (``doc_id``, ``text`` and a host column).

    ``base_failed``: fewer than 10 words, or over 20 percent of the words in
    five-word windows that the text repeats.  ``kept`` is false for those and
    for documents with fewer than 10 words outside boilerplate lines, which
    stand in more than ``most_share`` of the host's documents, and in more than
    ``most_documents``.  Lines
    are compared word by word, with A to Z in lower case.  ``boilerplate_words``
    counts the words taken out of ``text``; the other counts are those of the
    whole text.  A null or empty text has no words and fails; a null host is a
    host of its own; rows with repeated or null ids are judged one by one.
    Other columns take no part; with ``whole`` they come back, together, in ``document``.

    ``docs`` is read twice.  Unless it gives its rows in the same order each
    time, as files do, ``row`` must name a column of unique whole numbers.
    """
    rows = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col("doc_id").alias("doc_id"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").alias("text"),
                       *([F.struct(*[c for c in docs.columns if c != "text"]).alias("document")] if whole else []))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    document = rows.select("document") if whole else rows.select()
    measured = keep(rows.drop("document").mapInArrow(
        _measure_batches, f"row bigint, doc_id {id_type}, host string, {counts}, "
        "lines array<bigint>, line_words array<bigint>, sketches array<bigint>"), "lines")
    lines = (measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
             .withColumn("key", F.xxhash64("host", "line")).withColumn("site", F.xxhash64("host")))
    limits = measured.groupBy(F.xxhash64("host").alias("site")).agg(
        F.greatest(F.lit(float(most_documents)), F.count("*") * F.lit(most_share)).alias("most"))
    counted = (lines.groupBy("key").agg(F.count("*").alias("documents"), F.first("line").alias("line"),
                                        F.first("site").alias("site"))
               .where(F.col("documents") > most_documents).join(limits, "site")
               .where(F.col("documents") > F.col("most")).select("key", "line", "most"))
    # Joined on the line as well, so that the rows of a hot line can be split over tasks.
    frequent = keep(lines.join(counted, ["key", "line"]).select("row", "key", "line", "words", "most"), "frequent")
    shared = frequent.groupBy("row").agg(F.collect_list("line").alias("shared"))
    own = F.filter(F.arrays_zip("lines", "sketches"), lambda x: ~F.array_contains("shared", x["lines"]))
    rest = measured.join(shared, "row").select("row", F.array_min(F.transform(own, lambda x: x["sketches"])).alias("rest"))
    # A document without other lines is a copy of all that have none either.
    boilerplate = (frequent.join(rest, "row").select("key", "line", "most", F.coalesce("rest", F.lit(0)).alias("rest")).distinct()
                   .groupBy("key", "line", "most").count().where(F.col("count") > F.col("most")).select("key", "line"))
    removed = frequent.join(boilerplate, ["key", "line"]).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate"))
    left = F.col("n_words") - F.col("boilerplate_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = (measured.drop("doc_id", "host", "lines", "line_words", "sketches").join(removed, "row", "left")
              .fillna(0, "boilerplate_words").withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS)))
    out = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in document.schema)
    return rows.select("row", "doc_id", *document.columns, "text").join(judged, "row").drop("row").mapInArrow(
        _without_boilerplate,
        f"doc_id {id_type}, {out}{counts}, boilerplate_words bigint, base_failed boolean, kept boolean, text string")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges every row of ``documents``; its source column is the host."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))

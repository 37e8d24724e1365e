"""How the word use of sources differs from each other and from their language.

The terms that enough documents of a language contain are put in byte order and
built into minimal transducers.  All texts are then streamed through these,
which counts the terms of each source by their rank.  Smoothed shares, in whole
billionths, follow from the counts; ranks also settle ties.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.transducer import Transducer
from reviewlens.session import keep

#: ASCII letters in lower case, and every byte of a character beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")
LEAST_DOCUMENTS, SMOOTHING, TOP_TERMS = 30, 5, 50
#: Terms in one transducer, and bytes of transducers that go through the texts in one pass.
BLOCK_TERMS, PASS_BYTES = 500_000, 64 << 20
#: Different terms that a task counts before it passes them on, and text bytes split at once.
HELD_TERMS, PIECE_BYTES = 1 << 18, 1 << 20
#: Shares that are compared in one group: those of all sources of a language for a run of terms.
GROUP_SHARES = 1 << 19


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    start = 0
    while start < len(text):
        cut = BREAK.search(text, min(start + PIECE_BYTES, len(text)))
        end = cut.start() if cut else len(text)
        yield TERM.findall(text[start:end].lower())
        start = end


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _counted(counts: dict[tuple, Counter], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of a key's parts, term and count; the counts are emptied."""
    for key, own in counts.items():
        if own:
            keys = [pa.repeat(pa.scalar(part, pa.string()), len(own)) for part in key]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(list(own), pa.binary()),
                                              pa.array(list(own.values()), pa.int64())], names=names)
    counts.clear()


def common_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``rank`` of the terms in at least ``least`` documents of a language."""
    def count(batches: Iterable[pa.RecordBatch]):
        held, names = defaultdict(Counter), ["lang", "term", "n"]
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = set()
                own.update(*terms(text))
                held[lang,].update(own)
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from _counted(held, names)
        yield from _counted(held, names)

    kept = (docs.select("lang", "text").mapInArrow(count, "lang string, term binary, n bigint")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    # Ranks without one task for a whole language: places within ordered partitions, moved on by what lies before.
    placed = keep(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                  .select("lang", "term", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
                  "terms")
    parts = placed.groupBy("lang", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("lang").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    moved = parts.select("lang", "part", (before - F.col("first")).alias("move"))
    return placed.join(moved, ["lang", "part"]).select("lang", "term", (F.col("place") + F.col("move")).alias("rank"))


def _transducers(vocabulary: DataFrame) -> DataFrame:
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        packed = Transducer.build(rows["term"].to_pylist()).to_bytes()
        return pa.table({"lang": rows["lang"][:1], "first": rows["rank"][:1], "packed": pa.array([packed], pa.binary())})

    return (vocabulary.withColumn("block", F.floor(F.col("rank") / BLOCK_TERMS)).groupBy("lang", "block")
            .applyInArrow(build, "lang string, first bigint, packed binary"))


def _recounted(docs: DataFrame, packed: list) -> DataFrame:
    """Counts of the terms in some transducers, in all documents of their languages."""
    def count(batches: Iterable[pa.RecordBatch]):
        known = defaultdict(list)
        for lang, first, own in packed:
            known[lang].append((first, Transducer.from_bytes(own)))
        held: dict[tuple, Counter] = defaultdict(Counter)

        def ranked():
            for (lang, source), own in held.items():
                words, counts = list(own), np.fromiter(own.values(), np.int64, len(own))
                for first, transducer in known[lang]:
                    rank = transducer.ranks(words)
                    at = rank >= 0
                    if at.any():
                        yield pa.RecordBatch.from_arrays([
                            *[pa.repeat(pa.scalar(x, pa.string()), int(at.sum())) for x in (lang, source)],
                            pa.array(first + rank[at]), pa.array(counts[at])], names=["lang", "source", "rank", "n"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                for some in terms(text):
                    held[lang, source].update(some)
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from ranked()
        yield from ranked()

    return (docs.where(F.col("lang").isin(list({p.lang for p in packed}))).select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, rank bigint, n bigint"))


def source_term_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``rank`` and ``n`` of every common term that a source's texts contain.

    Transducers of up to ``PASS_BYTES`` travel with the tasks at once.  A larger
    vocabulary takes more passes over the texts, not more memory.
    """
    blocks = keep(_transducers(vocabulary), "transducers")
    passes, held = [[]], 0
    for block in blocks.select("lang", "first", F.octet_length("packed").alias("size")).orderBy("lang", "first").collect():
        if held + block.size > PASS_BYTES and passes[-1]:
            passes.append([])
            held = 0
        passes[-1].append(block)
        held += block.size
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, rank bigint, n bigint")
    for wanted in filter(None, passes):
        low, high = [F.struct(F.lit(b.lang).alias("lang"), F.lit(b.first).cast("bigint").alias("first")) for b in (wanted[0], wanted[-1])]
        packed = blocks.where(F.struct("lang", "first").between(low, high)).collect()
        counts = counts.unionByName(_recounted(docs, packed))
    return counts.groupBy("lang", "source", "rank").agg(F.sum("n").alias("n"))


def _share(count, total, size):
    """1 + floor(10^9 * (count + 5) / (total + 5 * size)); decimals keep it exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    above = (wide(count) + SMOOTHING) * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = wide(total) + wide(size) * SMOOTHING
    return F.lit(1) + F.call_function("div", above, F.nullif(below, F.lit(0).cast("decimal(20,0)")))


def _compare(rows: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language, over one run of terms."""
    marks = rows.filter(pa.compute.is_null(rows["rank"])).sort_by("source")
    cells = rows.filter(pa.compute.is_valid(rows["rank"]))
    width, start = marks["width"][0].as_py(), marks["start"][0].as_py()
    names = marks["source"].combine_chunks()
    shares = np.repeat(marks["share"].to_numpy()[:, None], width, axis=1)
    owner = pa.compute.index_in(cells["source"], names).to_numpy()
    shares[owner, cells["rank"].to_numpy() - start] = cells["share"].to_numpy()
    n = len(names)
    value = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
    pairs = one != other
    return pa.table({"lang": pa.repeat(marks["lang"][0], int(pairs.sum())), "source": names.take(pa.array(one[pairs])),
                     "item": names.take(pa.array(other[pairs])), "value": pa.array(value[pairs], pa.int64())})


def source_differences(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compares the term shares of the sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as an empty
    string, and other columns take no part.  Repeated rows count each time.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: the summed difference to each other source of the language,
      0 where no term is common enough;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    Ranks start at 1 with the highest value; equal values go in byte order.
    """
    docs = _prepared(docs)
    vocabulary = keep(common_terms(docs, least), "vocabulary")
    counts = keep(source_term_counts(docs, vocabulary), "term-counts")
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    lang = Window.partitionBy("lang")
    groups = keep(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                  .fillna(0, ["total", "size"]).withColumn("lang_total", F.sum("total").over(lang))
                  .withColumn("run", F.greatest(F.lit(1), F.floor(F.lit(GROUP_SHARES) / F.count("*").over(lang)))), "groups")
    used = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("size")))

    cells = used.select("lang", "source", F.floor(F.col("rank") / F.col("run")).alias("block"), "rank", "share")
    # Each source of a language marks every run of terms with its share of a term that it lacks.
    marks = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(
        F.greatest(F.col("size") - 1, F.lit(0)) / F.col("run"))))).select(
        "lang", "source", "block", F.coalesce(_share(F.lit(0), F.col("total"), F.col("size")), F.lit(0)).alias("share"),
        (F.col("block") * F.col("run")).alias("start"),
        F.least("run", F.col("size") - F.col("block") * F.col("run")).alias("width"))
    pairs = (marks.unionByName(cells, allowMissingColumns=True).groupBy("lang", "block")
             .applyInArrow(_compare, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    place = lambda *order: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), *order))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place("item").alias("rank"))

    usual = _share(F.sum("n").over(Window.partitionBy("lang", "rank")), F.col("lang_total"), F.col("size"))
    telling = (used.withColumn("value", F.col("share") - usual).where("value > 0")
               .withColumn("at", place("rank")).where(F.col("at") <= top))
    telling = telling.join(vocabulary, ["lang", "rank"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", F.col("at").alias("rank"))
    return pairs.unionByName(telling)


def document_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of ``documents``, language by language."""
    return source_differences(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Near-duplicate documents by min-max hashing.

Every permutation of the shingle space yields two signature values, the
smallest and the largest shingle, so ``2 * n`` values cost ``n`` hash
evaluations.  Runs of five minima, and runs of five maxima, are band keys:
documents that agree on one are candidates.  Candidates form families, and
within a family the full shingle sets of all members are compared, so no link
is lost to a badly chosen representative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.blocks import text_slices
from reviewlens.llm.textblocks import Fingerprints, Words, lower_ascii, mix, text_buffer
from reviewlens.operators.components import components
from reviewlens.session import keep

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BAND_VALUES = 5
#: 20 runs of permutations give 40 bands: at the least similarity of 0.75 a
#: pair shares no band with a chance of (1 - 0.75 ** 5) ** 40, about 2 in 100,000.
BAND_RUNS = 20
#: A family is compared in cells of at most so many texts or shingles.
CELL_TEXTS, CELL_SHINGLES = 4096, 2_000_000


def shingle_sets(texts) -> list[np.ndarray]:
    """Each text's distinct shingle fingerprints, in order; none without words."""
    data, offsets = text_buffer(texts)
    sets = []
    for first, last in text_slices(offsets):
        words = Words(lower_ascii(data[offsets[first]:offsets[last]]),
                      offsets[first:last + 1] - offsets[first])
        at, found = words.windows(SHINGLE_WORDS)
        edges = np.searchsorted(at, words.first)
        counts = np.diff(words.first)
        whole = Fingerprints(words.hashes).ranges(words.first[:-1], words.first[1:])
        for d, n in enumerate(counts.tolist()):
            sets.append(np.unique(found[edges[d]:edges[d + 1]]) if n >= SHINGLE_WORDS else whole[d:d + (n > 0)])
    return sets


_STEPS = mix(np.arange(1, 2 * BAND_RUNS * BAND_VALUES + 1, dtype=np.uint64)).reshape(-1, 2)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of non-empty shingle sets, a row for each set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets)])[:-1]
    keys = np.zeros((len(sets), 2 * BAND_RUNS), dtype=np.uint64)
    for run in range(BAND_RUNS):
        low, high = (np.full(len(sets), 2 * run + side, dtype=np.uint64) for side in (0, 1))
        for factor, shift in _STEPS[run * BAND_VALUES:(run + 1) * BAND_VALUES]:
            permuted = values * (factor | np.uint64(1)) + shift
            low = mix(low ^ np.minimum.reduceat(permuted, first))
            high = mix(high ^ np.maximum.reduceat(permuted, first))
        keys[:, 2 * run], keys[:, 2 * run + 1] = low, high
    return keys


def _sign(batches):
    for batch in batches:
        sets = shingle_sets(batch["text"])
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(sizes)
        digest, bands = np.zeros(len(sets), dtype=np.uint64), np.zeros((len(sets), 0))
        lists = pa.nulls(len(sets), pa.list_(pa.int64()))
        if len(full):
            used = [sets[i] for i in full]
            first = np.cumsum([0, *map(len, used)])[:-1]
            digest[full] = np.add.reduceat(mix(np.concatenate(used)), first)
            bands = band_keys(used)
            offsets = np.append(0, np.cumsum((sizes > 0) * bands.shape[1]))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes),
            "digest": pa.array(digest.view(np.int64)), "bands": lists})


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of every two sets."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count[column] > 1
    owner, column = owner[often], column[often]
    common = np.zeros((m, m), dtype=np.float32)
    # Frequent shingles: products of incidence matrices.  Rare ones: their pairs, counted.
    dense = np.flatnonzero(count > (1 if m <= 64 else 32))
    place = np.full(len(count), -1)
    place[dense] = np.arange(len(dense))
    width = max(1, (16 << 20) // (4 * m))
    order = np.argsort(place[column], kind="stable")
    owner, column = owner[order], column[order]
    edges = np.searchsorted(place[column], np.arange(0, len(dense) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        block = np.zeros((m, min(width, len(dense) - k * width)), dtype=np.float32)
        block[owner[a:b], place[column[a:b]] - k * width] = 1
        common += block @ block.T
    owner, column = owner[:edges[0]], column[:edges[0]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for step in range(1, 32):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        for part in np.array_split(same, len(same) // 1_000_000 + 1):
            np.add.at(common, (owner[part], owner[part + step]), 1)
            np.add.at(common, (owner[part + step], owner[part]), 1)
    return common


def linked(sets: list[np.ndarray], ids: np.ndarray, percent: int = SIMILAR_PERCENT):
    """(id, smallest id) for each set that is linked with another, directly or in steps."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    common = _overlaps(sets).astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, False)
    free, found = similar.any(axis=1), []
    while free.any():
        group = np.zeros(len(sets), dtype=bool)
        edge = np.zeros(len(sets), dtype=bool)
        edge[np.argmax(free)] = True
        while edge.any():
            group |= edge
            edge = similar[edge].any(axis=0) & ~group
        free &= ~group
        found += [(i, ids[group].min()) for i in ids[group]]
    return found


def _compare(table: pa.Table) -> pa.Table:
    """Links within every family of one bin."""
    table = table.sort_by("cell")
    cells, ids = table["cell"].to_numpy(), table["doc_id"].to_numpy()
    edges = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
    sets, found = shingle_sets(table["text"]), []
    for a, b in zip(edges[:-1], edges[1:]):
        found += linked(sets[a:b], ids[a:b])
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _cells(families: DataFrame) -> DataFrame:
    """Deals families into cells; of a large family, any two parts meet in one cell."""
    size = (families.groupBy("component")
            .agg(F.ceil(F.greatest(2 * F.count("*") / CELL_TEXTS, 2 * F.sum("n_shingles") / CELL_SHINGLES))
                 .alias("halves"))
            .withColumn("parts", F.when(F.col("halves") <= 2, 1).otherwise(F.col("halves")))
            .withColumn("side", F.pmod("component", F.lit(7))))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return (families.withColumn("side", F.pmod("component", F.lit(7))).join(size, ["component", "side"])
            .withColumn("part", part)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .select("node", F.xxhash64("component", F.least("part", "with"), F.greatest("part", "with"))
                    .alias("cell")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Words are runs without white space, with A to Z in lower case; a text of
    fewer than five words is one shingle.  Links are confirmed on the full
    sets and followed from document to document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached) and ``kept``, true for one document of each group.  A text
    that is null or has no words is linked with nothing.  Ids are whole
    numbers: rows with equal ids count as one document, and a row with a null
    id is linked with nothing, has a null component and is kept.  Other
    columns take no part.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = keep(rows.mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, digest bigint, bands array<bigint>"), "signatures")
    with_set = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets need no comparison: the smallest id stands for them.
    classes = with_set.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = keep(classes, "classes")
    keys = classes.select("node", F.posexplode("bands").alias("band", "key"))
    heads = (keys.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("members"),
                                     F.first("band").alias("band")).where("members > 1"))
    # Joined on the band as well, so that a hot key's rows can be split over tasks.
    candidates = keys.join(heads, ["key", "band"]).select(F.col("node").alias("a"), F.col("head").alias("b"))
    families = components(candidates).join(classes.select("node", "n_shingles"), "node")
    members = _cells(families)
    bins = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (members.join(rows.withColumnRenamed("doc_id", "node"), "node")
             .select(F.pmod("cell", F.lit(bins)).alias("bin"), "cell", F.col("node").alias("doc_id"), "text")
             .groupBy("bin").applyInArrow(_compare, "a bigint, b bigint"))
    found = components(links)
    named = classes.join(found, "node", "left").select(
        "digest", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest")
            .join(named, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the near-duplicate rows of ``documents`` and keeps one of each group."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

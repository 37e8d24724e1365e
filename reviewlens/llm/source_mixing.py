"""Sampling rates that bring a collection to target weights of its domains.

A classifier trained on a table of labels gives each document a probability
for every domain.  Nonnegative rates are then fitted by projected gradient
descent on the squared difference between expected and wanted token totals.
A document's rate follows from its own probabilities and the steps taken so
far, so a step needs only the tokens of each combination of probabilities.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import keep

DOMAINS = ("clean", "junk", "toxic")
#: The classifier learns from at most so many labelled documents and keeps so many telling words of each domain.
MOST_LABELLED, TELLING_WORDS = 20_000, 100
LEAST_SEEN, TIMES_AS_FREQUENT = 5, 3
ROUNDS, CLOSE_ENOUGH = 40, 0.001
#: Rounded probabilities have at most some 500,000 combinations, however many documents there are.
PROBABILITY_DIGITS = 3


def _with_features(docs: DataFrame) -> DataFrame:
    """Adds ``n_tokens`` and ``features``: lower-case words, and marks for the shares of symbols, capitals and new words.

    Each step is a column of its own, so that a text is split only once.
    """
    text = F.coalesce("text", F.lit(""))
    blanks = F.regexp_replace(F.lower(text), r"[\t-\r]", " ")
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda letters: F.regexp_count(text, F.lit(letters)) / size
    mark = lambda name, value, steps: F.concat(
        F.lit(f" {name} "), F.least(F.lit(5), F.ceil(steps * value)).cast("string"))
    return (docs.withColumn("words", F.array_remove(F.split(blanks, " "), ""))
            .withColumn("n_tokens", F.size("words").cast("bigint"))
            .withColumn("distinct", F.array_distinct("words"))
            .withColumn("features", F.concat("distinct", F.array(
                mark("symbols", share("[#*$%&|<>!]"), 100), mark("capitals", share("[A-Z]"), 10),
                mark("distinct", F.size("distinct") / F.greatest("n_tokens", F.lit(1)), 5))))
            .drop("text", "words", "distinct"))


def domain_classifier(docs: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Naive Bayes on telling words; adds ``n_tokens`` and a probability for each domain to rows, in place of ``text``.

    Each domain brings its own telling words, the ``TELLING_WORDS`` that set it
    apart most, so a domain with many of them leaves the others theirs.  Weaker
    words are left out: by their number they would outvote the strong ones.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1): toxic
    documents are one domain, the rest are clean or junk by quality.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    sample = (labels.select(F.col("doc_id").alias("labelled"), domain.alias("domain"))
              .where("domain is not null and labelled is not null")
              .orderBy(F.xxhash64("labelled"), "labelled", "domain").limit(MOST_LABELLED))
    told = _with_features(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("domain", "text")).select(
        # No row lacks features; plain explode would also test them on all documents, before the join.
        "domain", F.explode_outer("features").alias("word"))
    seen = keep(told.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(d) for d in DOMAINS]), "words")
    # Every document has exactly one symbol mark, so the marks count the documents.
    marks = seen.where(F.startswith("word", F.lit(" symbols "))).agg(*[F.sum(d) for d in DOMAINS]).first()
    totals = dict(zip(DOMAINS, (n or 0 for n in marks)))
    everything = sum(totals.values())
    # A telling word is several times as frequent in one domain as in the others.
    own = lambda d: (F.col(d) + 0.5) / (totals[d] + 1)
    others = lambda d: (sum(F.col(o) for o in DOMAINS if o != d) + 0.5) / (everything - totals[d] + 1)
    telling = lambda d: F.when((F.col(d) >= LEAST_SEEN) & (own(d) >= TIMES_AS_FREQUENT * others(d)),
                               own(d) * F.log(own(d) / others(d))).otherwise(0.0)
    strongest = lambda d: (seen.withColumn("telling", telling(d)).where("telling > 0")
                           .orderBy(F.desc("telling"), "word").limit(TELLING_WORDS).collect())
    # At three times the frequency elsewhere a word could tell of two domains; it counts once.
    words = list({w.word: w for d in DOMAINS for w in strongest(d)}.values())

    share = lambda row, d: (row[d] + 0.5) / (totals[d] + 1)
    constant = {d: math.log((totals[d] + 1) / (everything + len(DOMAINS))) + sum(
        math.log(1 - share(w, d)) for w in words) for d in DOMAINS}
    found = F.array_intersect("features", F.array(*[F.lit(w.word) for w in words]).cast("array<string>"))
    weights = F.create_map(*[x for w in words for x in (F.lit(w.word), F.array(
        *[F.lit(math.log(share(w, d) / (1 - share(w, d)))) for d in DOMAINS]))]) if words else None
    add = lambda acc, w: F.zip_with(acc, F.element_at(weights, w), lambda a, b: a + b)
    start = F.array(*[F.lit(constant[d]) for d in DOMAINS])
    scores = F.aggregate(found, start, add) if words else start
    odds = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))

    def classify(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != "text"]
        rows = _with_features(rows).select(*others, "n_tokens", scores.alias("scores")).withColumn("odds", odds)
        rows = rows.withColumn("sum", F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))
        return rows.select(*others, "n_tokens", *[
            F.round(F.col("odds")[i] / F.col("sum"), PROBABILITY_DIGITS).alias(d) for i, d in enumerate(DOMAINS)])
    return classify


def domain_probabilities(docs: DataFrame, labels: DataFrame, row: str | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``n_tokens`` and a probability for each domain."""
    rows = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", "text")
    return domain_classifier(rows, labels)(rows)


def fit_rates(documents: DataFrame, weights: dict[str, float]) -> Column:
    """The rate of a document, as an expression over its probabilities.

    ``documents`` has ``n_tokens`` and the probabilities, a row for each
    document or the sum of those with equal probabilities.

    Steps are measured in tokens, so documents with equal probabilities get
    equal rates whatever their length.
    """
    tokens = lambda d, rate: F.sum(F.col("n_tokens") * F.col(d) * rate)
    shared = documents.agg(*[F.sum(F.col("n_tokens") * F.col(a) * F.col(b)) for a in DOMAINS for b in DOMAINS]).first()
    shared = np.array([x or 0.0 for x in shared]).reshape(len(DOMAINS), -1)
    everything = documents.agg(F.sum("n_tokens")).first()[0] or 0
    wanted = {d: weights.get(d, 0.0) * everything / (sum(weights.values()) or 1) for d in DOMAINS}
    scale = np.where(shared.diagonal() > 0, shared.diagonal(), np.inf)
    close = CLOSE_ENOUGH * everything
    rate, before = F.lit(1.0), None
    for _ in range(ROUNDS):
        now = documents.agg(*[tokens(d, rate).alias(d) for d in DOMAINS]).first()
        missing = {d: wanted[d] - (now[d] or 0) for d in DOMAINS}
        settled = before is not None and max(abs(missing[d] - before[d]) for d in DOMAINS) <= close / 10
        if settled or max(map(abs, missing.values())) <= close:
            break
        before = missing
        # Each domain steps by its own scale.  Documents of mixed domains take part in several steps at
        # once; ``gain`` is what these add up to, and the step is as long as brings the totals closest.
        wish = np.array([missing[d] for d in DOMAINS])
        gain = shared @ (wish / scale)
        length = wish @ gain / max(gain @ gain, 1e-9)
        step = sum(F.col(d) * F.lit(float(n * length)) for d, n in zip(DOMAINS, wish / scale))
        rate = F.greatest(F.lit(0.0), rate + step)
    short = {d: round(n / everything, 4) for d, n in missing.items() if abs(n) > close}
    if short:
        logging.getLogger(__name__).warning("target weights cannot be met; missing shares of all tokens: %s", short)
    return rate


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], row: str | None = None) -> DataFrame:
    """How often to sample each document so that domain token totals match ``weights``.

    Returns ``row`` (the column of unique numbers that ``row`` names, or else a
    new number for each input row), ``doc_id``, ``n_tokens``,
    the probabilities ``clean``, ``junk`` and ``toxic``, ``rate`` and
    ``copies`` (the rate rounded up or down by a hash of the id, so that it
    holds on average).  A null or empty text has no tokens and is classified
    by its missing words.  Rows with null or repeated ids are rated one by
    one; without labels all domains are equally likely.  Other columns take no part.
    """
    documents = keep(domain_probabilities(docs, labels, row), "domains")
    profiles = keep(documents.groupBy(*DOMAINS).agg(F.sum("n_tokens").alias("n_tokens")), "profiles")
    lot = F.pmod(F.xxhash64("doc_id", "row"), F.lit(1_000_000)) / 1_000_000
    return (documents.withColumn("rate", fit_rates(profiles, weights))
            .withColumn("copies", F.floor(F.col("rate") + lot).cast("int")))


def mixed_documents(docs: DataFrame, labels: DataFrame, weights: dict[str, float], row: str) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixing_rates` says; ``row`` names a column of unique numbers."""
    copies = mixing_rates(docs, labels, weights, row).where("copies > 0").select("row", "copies")
    return (docs.select(F.struct(*docs.columns).alias("document"), F.col(row).alias("row")).join(copies, "row")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that give ``documents`` nine parts of clean text, one of junk and no toxic text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return mixing_rates(docs, labels, {"clean": 0.9, "junk": 0.1, "toxic": 0.0}).drop("row")

"""Held-out accuracy of the domain classifier, and token totals against their targets."""

import os

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.source_mixing import domain_probabilities, fit_rates, mixing_rates


def test_held_out_accuracy_and_targets(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    guessed = domain_probabilities(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    truth = F.when(F.col("toxic") == 1, F.col("toxic_p")).when(F.col("quality") == 0, F.col("junk")).otherwise(F.col("clean"))
    right = guessed.toDF(*["toxic_p" if i == 5 else c for i, c in enumerate(guessed.columns)]).agg(F.avg((truth > 0.5).cast("int")))
    assert right.first()[0] > 0.85
    rated = mixing_rates(docs, labels, {"clean": 0.9, "junk": 0.1})
    total = rated.agg(F.sum("n_tokens"), *[F.sum(F.col(d) * F.col("n_tokens") * F.col("rate")) for d in ("clean", "junk", "toxic")]).first()
    for got, want in zip(total[1:], (0.9, 0.1, 0.0)):
        assert abs(got / total[0] - want) < 0.02
    assert rated.where("rate < 0 or rate is null").isEmpty()


def test_few_held_out_junk_and_toxic_documents_pass_for_clean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    truth = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").otherwise("clean")
    guessed = (domain_probabilities(docs, labels.where(~held_out)).select("doc_id", F.col("clean").alias("p"))
               .join(labels.where(held_out).select("doc_id", truth.alias("truth")), "doc_id"))
    passed = {r.truth: r.share for r in guessed.groupBy("truth").agg(F.avg((F.col("p") > 0.5).cast("int")).alias("share")).collect()}
    assert passed["clean"] > 0.98 and passed["junk"] < 0.1 and passed["toxic"] < 0.1, passed


def test_odd_rows_and_missing_labels(frame):
    docs = frame([(1, None, 5), (1, "", 5), (None, "a b", 5)], "doc_id long, text string, row int")
    labels = frame([(None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    assert sorted(r.n_tokens for r in mixing_rates(docs, labels, {"clean": 1.0}).collect()) == [0, 0, 2]
    assert mixing_rates(docs.limit(0), labels, {"clean": 1.0}).count() == 0


def test_words_are_counted_and_empty_tables_are_rated(spark):
    schema, labels = "doc_id bigint, text string, words string", "doc_id bigint, quality int, toxic int"
    texts = [(1, " Two\t\nwords ", "x"), (2, None, None), (3, "", "y"), (None, "one", None), (None, "one", None)]
    rated = mixing_rates(spark.createDataFrame(texts, schema), spark.createDataFrame([], labels), {"clean": 1.0})
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rated.collect()) == [(0, 1), (0, 1), (1, 2), (2, 0), (3, 0)]
    assert mixing_rates(spark.createDataFrame([], schema), spark.createDataFrame([], labels), {"clean": 1.0}).count() == 0


def test_without_labels_every_document_keeps_its_rate(frame):
    docs = frame([(i, f"some text number {i}") for i in range(200)], "doc_id long, text string")
    rated = mixing_rates(docs, frame([], "doc_id long, quality int, toxic int"), {"clean": 1.0}).collect()
    assert all(abs(r.rate - 1) < 0.01 for r in rated)
    assert sum(r.copies for r in rated) >= 195


def test_rates_agree_with_a_long_plain_fit(spark, frame):
    # Documents of one, two or all domains; weights that can be met.
    rnd = np.random.default_rng(5)
    shares = np.round(rnd.dirichlet([0.3] * 3, 40), 3)
    tokens = rnd.integers(1, 500, 40)
    rows = frame([(int(n), *map(float, p)) for n, p in zip(tokens, shares)], "n_tokens long, clean double, junk double, toxic double")
    weights = {"clean": 0.7, "junk": 0.2, "toxic": 0.1}
    rates = [r.rate for r in rows.withColumn("rate", fit_rates(rows, weights)).collect()]
    wanted, plain = np.array(list(weights.values())) * tokens.sum(), np.ones(40)
    for _ in range(20_000):
        plain = np.maximum(0, plain + shares @ (wanted - shares.T @ (tokens * plain)) / tokens.sum())
    for fitted in (rates, plain):
        assert np.abs(shares.T @ (tokens * np.array(fitted)) - wanted).max() < 0.002 * tokens.sum()
    assert np.abs(np.array(rates) - plain).max() < 0.25

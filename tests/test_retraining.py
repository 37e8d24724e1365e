"""Tuning and retraining from additive counts, against fits on the rows themselves."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import labels, metrics, model, sampling
from reviewlens.operators.class_counts import load_counts
from reviewlens.plans import retraining, training
from reviewlens.sources import read_messages, read_review_corpus


def fitted_plainly(rows, size=10000):
    return model.fit_classifier(rows, num_features=size)


def parameters(fitted):
    classifier = fitted.stages[-1]
    return np.array(classifier.theta.toArray()), classifier.pi.toArray()


def test_tuning_equals_nine_plain_fits(spark, sf_small, scratch_dir):
    reviews = read_review_corpus(spark, sf_small)
    sizes = (50, 1000, 3001)
    got = {r.num_features: r for r in retraining.tune_model(reviews, f"{scratch_dir}/tuned", sizes).collect()}
    train = sampling.with_fold(sampling.train_test_split(sampling.rebalance(labels.label_reviews(reviews)))[0], 3).cache()
    per_fold = [r["count"] for r in train.groupBy("fold").count().collect()]
    assert len(per_fold) == 3 and min(per_fold) > 0.8 * max(per_fold)
    for size in sizes:
        plain = []
        for fold in range(3):
            fitted = fitted_plainly(train.where(F.col("fold") != fold), size)
            plain.append(metrics.model_metrics(model.score(train.where(F.col("fold") == fold), fitted, "review")).first())
        assert got[size].accuracy == pytest.approx(np.mean([m.accuracy for m in plain]), abs=1e-9)
        assert got[size].weighted_f1 == pytest.approx(np.mean([m.weighted_f1 for m in plain]), abs=1e-9)
    best = [size for size in sizes if got[size].best]
    assert best == [min(sizes, key=lambda s: (-got[s].weighted_f1, s))]
    saved, plain = model.load_model(f"{scratch_dir}/tuned"), fitted_plainly(train, best[0])
    for a, b in zip(parameters(saved), parameters(plain)):
        assert np.allclose(a, b, rtol=1e-12, atol=0)


def collected_by_rule(rows):
    """(payload hash, label, text) of different payloads, decoded with Python's json."""
    out = {}
    for value in {r.value for r in rows if r.value}:
        try:
            review = json.loads(value)
        except ValueError:
            continue
        if not isinstance(review, dict) or review.get("reviewText") is None:
            continue
        vote = int(review.get("vote") or 0)
        if vote == 0 or vote > 10:
            out[hashlib.md5(value.encode()).hexdigest()] = (int(vote > 10), review["reviewText"].lower())
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_retraining_equals_a_full_refit(spark, request, which):
    tables = request.getfixturevalue(which)
    path = training.model_path(spark, tables)
    training.ensure_model(spark, tables)
    before = parameters(model.load_model(path))
    got = retraining.retrain_with_collected_reviews(spark, tables).first()
    assert all(np.array_equal(a, b) for a, b in zip(before, parameters(model.load_model(path))))

    known = collected_by_rule(read_messages(spark, tables).collect())
    positive = sum(label for label, _ in known.values())
    assert (got.n_positive, got.n_negative) == (positive, len(known) - positive)
    assert got.n_train + got.n_test == positive + (len(known) - positive) // 2
    rows = spark.createDataFrame([(k, *v) for k, v in known.items()], "review_id string, label int, review string")
    train, test = sampling.train_test_split(sampling.rebalance(rows))
    old = sampling.train_test_split(sampling.rebalance(training.labelled_reviews(spark, tables)))[0]
    full = fitted_plainly(old.select("review", "label").unionByName(train.select("review", "label")))
    new = model.load_model(training.model_path(spark, tables, "helpfulness-retrained"))
    for a, b in zip(parameters(new), parameters(full)):
        assert np.allclose(a, b, rtol=1e-12, atol=0)
    if got.n_test:
        want = metrics.model_metrics(model.score(test, full, "review")).first()
        assert (got.new_accuracy, got.new_weighted_f1) == pytest.approx((want.accuracy, want.weighted_f1))
    else:
        assert got.new_accuracy is None and got.saved_weighted_f1 is None


def test_retraining_without_new_reviews_changes_nothing(spark, odd_dir, scratch_dir):
    path = training.model_path(spark, odd_dir)
    training.ensure_model(spark, odd_dir)
    nothing = retraining.collected_reviews(read_messages(spark, odd_dir).limit(0))
    out = retraining.retrain_model(nothing, path, f"{scratch_dir}/same")
    assert list(out.values()) == [0, 0, 0, 0, None, None, None, None]
    for a, b in zip(parameters(model.load_model(f"{scratch_dir}/same")), parameters(model.load_model(path))):
        assert np.allclose(a, b, rtol=1e-12, atol=0)
    assert load_counts(spark, path).docs.sum() == load_counts(spark, f"{scratch_dir}/same").docs.sum()

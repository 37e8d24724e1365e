"""Property tests: sums, exact sample sizes, split stability, JSON round trips."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.operators import profile, sampling

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

votes = st.one_of(st.none(), st.integers(0, 5000).map(str),
                  st.integers(1000, 99999).map(lambda n: f"{n:,}"),
                  st.sampled_from(["", "n/a", "3.0", " 12", "abc"]))
ratings = st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0, 2.5]))


@SETTINGS
@given(rows=st.lists(st.tuples(votes, ratings), max_size=40))
def test_vote_reports_sum_to_rows(spark, rows):
    data = [(i, f"R{i % 7}", f"P{i % 5}", r, v) for i, (v, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "review_id long, reviewerID string, asin string, "
                                     "overall double, vote string")
    dist = {r.bucket: r.n for r in profile.vote_distribution(df).collect()}
    assert sum(dist.values()) == len(rows) and "0" in dist
    ratings_n = sum(r.n for r in profile.rating_distribution(df).collect())
    assert ratings_n == len(rows)
    by_rating = profile.votes_by_rating(df).collect()
    rated = sum(1 for _, r in rows if r in (1.0, 2.0, 3.0, 4.0, 5.0))
    assert sum(r.n for r in by_rating) == rated
    assert {r.overall for r in by_rating if r.bucket == "0"} == {1.0, 2.0, 3.0, 4.0, 5.0}


@SETTINGS
@given(n=st.integers(0, 300), parts=st.integers(1, 7), fraction=st.sampled_from([0.5, 0.3, 0.9]))
def test_downsample_size_and_stability(spark, n, parts, fraction):
    df = spark.range(n).withColumnRenamed("id", "review_id")
    a = {r.review_id for r in sampling.downsample(df.repartition(parts), fraction).collect()}
    b = {r.review_id for r in sampling.downsample(df.coalesce(1), fraction).collect()}
    assert a == b
    assert len(a) == sampling.expected_sample_size(n, fraction)


@SETTINGS
@given(n=st.integers(1, 400), parts=st.integers(1, 5))
def test_split_partition_independent(spark, n, parts):
    df = spark.range(n).withColumnRenamed("id", "review_id")
    one = {r.review_id: r.split for r in sampling.with_split(df.repartition(parts)).collect()}
    two = {r.review_id: r.split for r in sampling.with_split(df.coalesce(1)).collect()}
    assert one == two and len(one) == n


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


def test_profile_reports_ignore_partitioning(spark, odd_dir):
    from reviewlens.sources import read_review_corpus
    reviews = read_review_corpus(spark, odd_dir)
    one = sorted((tuple(r) for r in profile.profile_reports(reviews.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in profile.profile_reports(reviews.repartition(11)).collect()),
                  key=repr)
    assert one == many

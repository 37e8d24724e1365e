"""Profile reports against DuckDB, plus bucket edges and NULL handling."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import activity_bucket, helpful_label, vote_bucket, vote_count
from reviewlens.operators import profile
from reviewlens.plans import profile as plans
from tests.sqlcheck import assert_same_rows

CASES = [
    (plans.corpus_summary, profile.CORPUS_SUMMARY_SQL),
    (plans.rating_distribution, profile.RATING_DISTRIBUTION_SQL),
    (plans.reviewer_activity, profile.REVIEWER_ACTIVITY_SQL),
    (plans.product_popularity, profile.PRODUCT_POPULARITY_SQL),
    (plans.product_reach, profile.PRODUCT_REACH_SQL),
    (plans.vote_distribution, profile.VOTE_DISTRIBUTION_SQL),
    (plans.votes_by_rating, profile.VOTES_BY_RATING_SQL),
    (plans.verified_distribution, profile.VERIFIED_DISTRIBUTION_SQL),
    (plans.ratings_by_verified, profile.RATINGS_BY_VERIFIED_SQL),
    (plans.reviews_per_day, profile.REVIEWS_PER_DAY_SQL),
    (plans.category_summary, profile.CATEGORY_SUMMARY_SQL),
    (plans.votes_by_category, profile.VOTES_BY_CATEGORY_SQL),
    (plans.ratings_by_category, profile.RATINGS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_profile_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_activity_bucket_edges(spark):
    df = spark.createDataFrame([(n,) for n in (0, 5, 6, 9, 10, 14, 15, 19, 20, 1000)], "n long")
    got = [r.b for r in df.select(activity_bucket("n").alias("b")).collect()]
    assert got == ["5", "5", "10", "10", "15", "15", "20", "20", ">20", ">20"]


def test_vote_bucket_edges(spark):
    votes = [None, "0", "5", "6", "9", "10", "19", "20", "49", "50", "99", "100", "199",
             "200", "499", "500", "999", "1000", "1,234", "abc", "", "n/a", "3.0", " 12"]
    df = spark.createDataFrame([(v,) for v in votes], "vote string")
    got = [r.b for r in df.select(vote_bucket("vote").alias("b")).collect()]
    assert got == ["0", "5", "5", "10", "10", "20", "20", "50", "50", "100", "100", "200",
                   "200", "500", "500", "1000", "1000", ">1000", ">1000", ">1000", ">1000",
                   ">1000", ">1000", "20"]


def test_vote_count_and_label(spark):
    votes = [None, "0", "10", "11", "1,234", "abc", "3.0", " 12", "\t7\n"]
    df = spark.createDataFrame([(v,) for v in votes], "vote string")
    rows = df.select(vote_count("vote").alias("c"), helpful_label("vote").alias("l"),
                     helpful_label("vote", strip_commas=False).alias("raw")).collect()
    assert [r.c for r in rows] == [None, 0, 10, 11, 1234, None, None, 12, 7]
    assert [r.l for r in rows] == [0, None, None, 1, 1, None, None, 1, None]
    assert rows[4].raw is None


def test_empty_input_keeps_zero_bucket(spark):
    from reviewlens.sources import REVIEW_CORPUS_SCHEMA
    empty = spark.createDataFrame([], REVIEW_CORPUS_SCHEMA)
    assert [tuple(r) for r in profile.vote_distribution(empty).collect()] == [("0", 0)]
    rows = profile.votes_by_rating(empty).orderBy("overall").collect()
    assert [(r.overall, r.bucket, r.n) for r in rows] == [(float(s), "0", 0) for s in range(1, 6)]


def test_null_reviewer_is_one_group_but_not_counted(spark):
    df = spark.createDataFrame(
        [(None, "p1"), (None, "p1"), ("r1", "p1")], "reviewerID string, asin string"
    ).withColumn("overall", F.lit(5.0))
    summary = profile.corpus_summary(df).collect()[0]
    assert summary.n_reviewer == 1
    buckets = {r.bucket: r.n for r in profile.reviewer_activity(df).collect()}
    assert buckets == {"5": 2}


def test_session_time_zone_does_not_move_days(spark):
    df = spark.createDataFrame([(1304380800,), (1304380800 + 86399,)], "unixReviewTime long")
    for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        assert [tuple(r) for r in profile.reviews_per_day(df).collect()] == [("2011 05 03", 2)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from reviewlens.operators import labels
    from reviewlens.plans import loading, training
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("false", "true"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert_same_rows(plans.vote_distribution(spark, odd_dir),
                             profile.VOTE_DISTRIBUTION_SQL, odd_dir)
            assert_same_rows(training.labelled_reviews(spark, odd_dir),
                             labels.LABELLED_REVIEWS_SQL, odd_dir)
            assert_same_rows(loading.load_review_corpus(spark, odd_dir),
                             loading.LOAD_REVIEW_CORPUS_SQL, odd_dir)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_small_selectors(spark):
    from reviewlens.functions import has_vote
    from reviewlens.operators import catalog, labels
    df = spark.createDataFrame(
        [(1, True, 5.0, None, 1304380800), (2, False, 4.0, "3", 0), (3, None, 5.0, "12", 86399)],
        "review_id long, verified boolean, overall double, vote string, unixReviewTime long")
    assert [r.review_id for r in profile.with_verified(df, True).collect()] == [1]
    assert [r.review_id for r in profile.with_verified(df, False).collect()] == [2]
    assert sorted(r.review_id for r in profile.with_rating(df, 5).collect()) == [1, 3]
    assert [r.v for r in df.orderBy("review_id").select(has_vote("vote").alias("v")).collect()] == [
        False, True, True]
    days = {r.review_id: r.review_day for r in profile.with_review_day(df).collect()}
    assert days == {1: "2011 05 03", 2: "1970 01 01", 3: "1970 01 01"}
    labelled = df.withColumn("label", F.when(F.col("vote").isNull(), 0).otherwise(1))
    assert [r.review_id for r in labels.of_class(labelled, 0).collect()] == [1]
    a = spark.createDataFrame([("Toys", "0001")], "category string, asin string")
    b = spark.createDataFrame([("Toys", "0001"), ("Books", "0002")], "category string, asin string")
    assert catalog.combine_seeds(a, b).count() == 3

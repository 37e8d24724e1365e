"""Loading, seed lists, frontier and the profile report files."""

import json
import os

import pytest

from pyspark.sql import functions as F

from reviewlens.operators import catalog, profile
from reviewlens.plans import loading
from reviewlens.sources.files import (
    read_product_seeds,
    read_reviews,
    read_written_seeds,
    write_product_seeds,
)
from tests.sqlcheck import assert_same_rows, duckdb_frame


def test_seed_products_and_frontier(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        assert_same_rows(loading.seed_products(spark, tables), catalog.SEED_PRODUCTS_SQL, tables)
        assert_same_rows(loading.page_frontier(spark, tables), catalog.PAGE_FRONTIER_SQL, tables)


def test_extract_product_seeds_round_trip(spark, odd_dir):
    assert_same_rows(loading.extract_product_seeds(spark, odd_dir),
                     catalog.PRODUCT_CATALOG_SQL, odd_dir)


def test_seed_csv_keeps_leading_zeros(spark, scratch_dir):
    df = spark.createDataFrame([("Toys", "0123456789"), ("Toys", "123456789"),
                                ("Books", "B000000001")], "category string, asin string")
    out = os.path.join(scratch_dir, "seeds")
    write_product_seeds(df, out)
    back = sorted(tuple(r) for r in read_written_seeds(spark, out).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    # A seed file in the collector's own format: unnamed index column, then asin.
    csv_path = os.path.join(scratch_dir, "Toys_5.json.csv")
    with open(csv_path, "w") as fh:
        fh.write(",asin\n0,0123456789\n1,B000000002\n")
    rows = read_product_seeds(spark, csv_path).collect()
    assert [(r.seed_file, r.asin) for r in rows] == [
        ("Toys_5.json.csv", "0123456789"), ("Toys_5.json.csv", "B000000002")]
    assert [tuple(r) for r in catalog.seed_products(read_product_seeds(spark, csv_path))
            .collect()] == [("Toys", "0123456789"), ("Toys", "B000000002")]


def test_load_review_corpus_types_and_partitions(spark, odd_dir):
    loaded = loading.load_review_corpus(spark, odd_dir)
    assert loaded.columns == list(loading.LOADED_COLUMNS)
    expected = duckdb_frame("""
        SELECT review_id, vote, regexp_replace(source_file, '_5\\.json$', '') AS category,
               DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d
        FROM review_corpus""", odd_dir)
    got = {r.review_id: r for r in loaded.collect()}
    assert len(got) == len(expected)
    for rec in expected.itertuples(index=False):
        row = got[rec.review_id]
        assert row.vote == rec.vote and row.category == rec.category
        assert row.review_day == rec.d.date()


def test_json_lines_reader(spark, scratch_dir):
    # Two corpus rows made up for the test, one with missing keys.
    path = os.path.join(scratch_dir, "Toys_5.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"reviewerID": "R1", "asin": "0000000001", "overall": 5.0,
                             "vote": "1,234", "verified": True, "reviewText": "Great battery",
                             "reviewTime": "05 3, 2011", "unixReviewTime": 1304380800,
                             "style": {"Color:": " Red"}}) + "\n")
        fh.write(json.dumps({"reviewerID": "R2", "asin": "0000000001", "overall": 1.0,
                             "verified": False, "vote": 3}) + "\n")
    df = read_reviews(spark, path)
    rows = df.orderBy("reviewerID").collect()
    assert [r.vote for r in rows] == ["1,234", "3"]
    assert rows[0].asin == "0000000001" and rows[1].reviewText is None
    assert rows[0].source_file == "Toys_5.json" and rows[0]["style"]["Color:"] == " Red"


def test_profile_reports_overwrite(spark, odd_dir):
    first = loading.profile_corpus_reports(spark, odd_dir).count()
    again = loading.profile_corpus_reports(spark, odd_dir)
    assert again.count() == first
    assert again.where(F.col("report") == "vote_rating_3.0").where(F.col("key") == "0").count() == 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_loading_jobs_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(loading.load_review_corpus(spark, tables), loading.LOAD_REVIEW_CORPUS_SQL, tables)
    assert_same_rows(loading.profile_corpus_reports(spark, tables),
                     loading.PROFILE_CORPUS_REPORTS_SQL, tables)


def test_seed_ids_with_blanks_and_empty_ids_survive_the_round_trip(spark, scratch_dir):
    from reviewlens.sources import files
    rows = [("Books", " B1"), ("Books", ""), ("Books", "007 "), ("123", 'a"b')]
    files.write_product_seeds(spark.createDataFrame(rows, "category string, asin string"), f"{scratch_dir}/seeds")
    assert sorted(map(tuple, files.read_written_seeds(spark, f"{scratch_dir}/seeds").collect())) == sorted(rows)


def test_an_earlier_result_stays_readable_after_a_second_call(spark, sf_tiny):
    from reviewlens.plans import loading
    for job in (loading.load_review_corpus, loading.extract_product_seeds):
        first = job(spark, sf_tiny)
        job(spark, sf_tiny)
        assert first.count() > 0


def test_raw_review_files_load_with_lasting_ids(spark, scratch_dir):
    # Lines made up for the test: an unusual style key, numeric votes, copies, and lines that are no object.
    good = {"asin": "007", "vote": 12, "style": {"gr\u00f6\u00dfe": " XL"}, "overall": 4.0, "verified": True,
            "unixReviewTime": 1304380800, "colour": "ignored"}
    bad = ["[1, 2]", '{"asin": "1"', '{"asin": "1"} {"asin": "2"}', "null", "text"]
    lines = [json.dumps(good), "", "   ", *bad, json.dumps({"asin": "2", "vote": "1,234"}), *['{"asin": "3"}'] * 5]
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    for name in ("12_5.json", "Toys_5.json"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")

    def load(name, partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        return loading.load_review_files(spark, folder, os.path.join(scratch_dir, name)).collect()

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first, again = load("one", "3"), load("two", "5")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    by_id = {r.review_id: r for r in first}
    assert by_id == {r.review_id: r for r in again}
    assert len(first) == 14 and len({r.review_id for r in first}) == 14
    row = next(r for r in first if r.asin == "007" and r.category == "12")
    assert (row.vote, row.vote_count, row["style"], row.verified, row.overall) == (
        "12", 12, {"gr\u00f6\u00dfe": " XL"}, True, 4.0)
    assert {r.vote_count for r in first if r.asin == "2"} == {1234}
    rejects = spark.read.parquet(os.path.join(scratch_dir, "one", "rejects")).collect()
    assert sorted(r.line for r in rejects) == sorted(bad * 2)


def test_load_ids_are_unique_and_lasting_with_many_copies(spark):
    from reviewlens.sources import files
    rows = [("a.json", f"line {i}") for i in range(500)] + [("a.json", "copy")] * 3000 + [("b.json", "copy")] * 2
    lines = spark.createDataFrame(rows, "source_file string, line string")
    loads = [sorted(map(tuple, files.with_load_ids(lines.repartition(n)).collect())) for n in (1, 7)]
    assert loads[0] == loads[1]
    assert sorted(r[1:] for r in loads[0]) == sorted(rows)
    assert len({r[0] for r in loads[0]}) == len(rows)
    # Only copies are numbered; all other lines go by their hash.
    assert {line for i, _, line in loads[0] if i < 0} == {"copy"}
    assert files.with_load_ids(lines.limit(0)).count() == 0


def test_pages_to_fetch_leaves_out_fetched_addresses(spark):
    from reviewlens.operators import catalog
    frontier = catalog.page_frontier(spark.createDataFrame([(" 01",), ("",)], "asin string"), pages=2)
    url = {(r.asin, r.page): r.url for r in frontier.collect()}
    pages = spark.createDataFrame(
        [(url[" 01", 1], 200, "<p>"), (url[" 01", 1], 200, "<p>"), (url[" 01", 2], 503, "<p>"),
         (url["", 1], 200, None), (url["", 2], None, "<p>")], "url string, status int, html string")
    got = {(r.asin, r.page) for r in catalog.pages_to_fetch(frontier, pages).collect()}
    assert got == {(" 01", 2), ("", 1), ("", 2)}

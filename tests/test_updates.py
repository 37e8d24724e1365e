"""Profile updates, category overlap and the inventory of JSON fields."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import approx, profile
from reviewlens.operators.inventory import field_inventory, paths_of
from reviewlens.plans import loading
from reviewlens.sources import read_line_table, read_messages, read_review_corpus
from reviewlens.sources.files import is_json_object, parse_review_lines


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_refreshed_reports_equal_a_full_run(spark, request, which):
    tables = request.getfixturevalue(which)
    new = parse_review_lines(read_line_table(spark, tables).where(is_json_object("line")))
    columns = ["reviewerID", "asin", "overall", "vote"]
    whole = profile.profile_reports(read_review_corpus(spark, tables).select(*columns).unionByName(new.select(*columns)))
    want = {(r.report, r.key or "null", r.n) for r in whole.collect()}
    assert {tuple(r) for r in loading.refresh_corpus_profile(spark, tables).collect()} == want


def test_deliveries_in_any_order_and_again(spark, sf_tiny, scratch_dir):
    reviews = read_review_corpus(spark, sf_tiny)
    parts = {"a": reviews.where("review_id % 3 = 0"), "b": reviews.where("review_id % 3 > 0"), "none": reviews.limit(0)}
    want = {tuple(r) for r in loading.profile_corpus_reports(spark, sf_tiny).collect()}
    for order in (["a", "b", "none"], ["none", "b", "a", "b"]):
        for name in order:
            got = loading.profile_delivery(parts[name], f"{scratch_dir}/{len(order)}", name)
        assert {tuple(r) for r in got.collect()} == want


def test_overlap_of_small_categories_is_exact(spark, odd_dir):
    ids = {}
    for r in read_review_corpus(spark, odd_dir).collect():
        own = ids.setdefault(r.source_file.removesuffix("_5.json"), (set(), set()))
        own[0].add(r.reviewerID)
        own[1].add(r.asin)
    want = {(a, b, len((ids[a][0] & ids[b][0]) - {None}), len(ids[a][1] & ids[b][1])) for a in ids for b in ids if a < b}
    got = approx.category_overlap(read_review_corpus(spark, odd_dir)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_overlap_stays_within_its_error(spark):
    # Made-up ids: 600,000 and 400,000 reviewers, 50,000 of them in both; no common product.
    rows = spark.range(1_000_000).select(
        F.explode(F.when(F.col("id") < 50_000, F.array(F.lit("A_5.json"), F.lit("B_5.json"))).otherwise(
            F.array(F.when(F.col("id") < 600_000, "A_5.json").otherwise("B_5.json")))).alias("source_file"),
        F.col("id").cast("string").alias("reviewerID"))
    got, = approx.category_overlap(rows.withColumn("asin", F.col("source_file"))).collect()
    assert got.shared_products == 0
    assert abs(got.shared_reviewers - 50_000) <= 0.05 * 50_000 + 0.001 * 1_000_000


def test_paths_of_payloads():
    # Payloads made up for the test.
    assert paths_of('{"a": {"b c": 1, "\\u0062 c": "x"}, "l": [1, [null], {"k": true}], "l2": []}') == {
        ("", "object"), ("/a", "object"), ("/a/b c", "number"), ("/a/b c", "string"), ("/l", "array"), ("/l/*", "number"),
        ("/l/*", "array"), ("/l/*/*", "null"), ("/l/*", "object"), ("/l/*/k", "boolean"), ("/l2", "array")}
    for payload in (None, "", " ", "[]", "1", "null", '{"a": 1', '{"a": NaN}', '{"a": 1} x', "{'a': 1}", "[" * 200_000):
        assert paths_of(payload) == {("", "invalid")}
    assert paths_of(' {"a": ' + "9" * 5000 + "} ") == {("", "object"), ("/a", "number")}


def test_inventory_of_lines_and_messages(spark, odd_dir):
    def kind(value):
        return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")

    def walk(path, value):
        yield path, kind(value)
        for key, own in value.items() if isinstance(value, dict) else [("*", v) for v in value] if isinstance(value, list) else []:
            yield from walk(f"{path}/{key}", own)

    want = Counter()
    lines = [("lines", r.line) for r in read_line_table(spark, odd_dir).collect()]
    landed = {(r.partition, r.offset): r.value for r in read_messages(spark, odd_dir).collect()}
    for source, value in lines + [("messages", v) for v in landed.values()]:
        try:
            found = json.loads(value or "")
        except ValueError:
            found = None
        want.update({(source, *p) for p in walk("", found)} if isinstance(found, dict) else [(source, "", "invalid")])
    got = loading.json_field_inventory(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == {(*k, n) for k, n in want.items()} and len(got) == len(want)
    odd = spark.createDataFrame([(None, '{"\\ud800": 1}'), ("s", None)], "source string, value string")
    assert {tuple(r) for r in field_inventory(odd).collect()} == {
        (None, "", "object", 1), (None, "/?", "number", 1), ("s", "", "invalid", 1)}

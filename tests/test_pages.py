"""Page extraction, normalisation, rejects and the take-while cut."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import pages
from reviewlens.plans import pages as page_jobs
from reviewlens.sources import PAGE_SCHEMA

URL = "https://shop.example/product-reviews/{asin}/?ie=UTF8&pageNumber=1&sortBy=recent"


def review_html(name="Sam", rating="4.0 out of 5 stars", title="Light &amp; solid",
                date="Reviewed in Canada on June 2, 2020", badge="Verified Purchase",
                body=" Works.<br>Lasts. ", vote="One person found this helpful",
                profile="/gp/profile/user1/ref=x"):
    # Markup made up for the test, in the shape of a review-list entry.
    parts = ['<div class="card review">']
    if profile is not None:
        parts.append(f'<a class="a-profile" href="{profile}"><span class="a-profile-name">{name}</span></a>')
    if rating is not None:
        parts.append(f'<i class="review-rating"><span>{rating}</span></i>')
    parts.append(f'<a class="review-title"> <span>{title}</span> </a>')
    if date is not None:
        parts.append(f'<span class="review-date">{date}</span>')
    if badge is not None:
        parts.append(f'<span data-hook="avp-badge">{badge}</span>')
    parts.append(f'<span class="review-text-content"><span>{body}</span></span>')
    if vote is not None:
        parts.append(f'<span class="cr-vote-text">{vote}</span>')
    parts.append("</div>")
    return "\n".join(parts)


def page(reviews, outside=""):
    return f'<html><body>{outside}<div id="cm_cr-review_list">{"".join(reviews)}</div></body></html>'


def frame(spark, pages_html):
    rows = [(i, URL.format(asin=asin), None, 200, html) for i, (asin, html) in enumerate(pages_html)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_fixture_page(spark):
    df = frame(spark, [("B000000001", page([review_html()]))])
    rows = pages.normalize_reviews(pages.extract_reviews(df)).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    assert got == {"page_id": 0, "pos": 1, "asin": "B000000001", "reviewerID": "user1/ref=x",
                   "reviewerName": "Sam", "overall": 4.0, "summary": "Light & solid",
                   "reviewTime": "June 2, 2020", "verified": True, "reviewText": "Works.Lasts.",
                   "vote": 1}


def test_variants(spark):
    reviews = [
        review_html(vote=None),
        review_html(vote="12 people found this helpful"),
        review_html(vote="1,234 people found this helpful"),
        review_html(badge=None),
        review_html(date="Reviewed in Lebanon on June 2, 2019"),
        review_html(date=None),
        review_html(profile=None),
        review_html(rating=None),
        review_html(date="Reviewed in Lebanon"),
    ]
    df = frame(spark, [("0000000007", page(reviews))])
    extracted = pages.extract_reviews(df)
    norm = {r.pos: r for r in pages.normalize_reviews(extracted).collect()}
    assert [norm[p].vote for p in (1, 2, 3)] == [0, 12, 1234]
    assert norm[4].verified is False
    assert norm[5].reviewTime == "June 2, 2019"
    assert norm[1].asin == "0000000007"
    rejects = {r.pos: r.reason for r in pages.review_rejects(extracted).collect()}
    assert rejects == {6: "no_date", 7: "no_profile", 8: "no_rating", 9: "no_date"}
    assert set(norm) == {1, 2, 3, 4, 5}


def test_take_while(spark):
    years = [2020, 2019, 2018, 2020]
    reviews = [review_html(date=f"Reviewed in Canada on June 2, {y}") for y in years]
    other = [review_html(date="Reviewed in Canada on June 2, 2018"), review_html()]
    df = frame(spark, [("B1", page(reviews)), ("B2", page(other))])
    kept = pages.recent_reviews(pages.normalize_reviews(pages.extract_reviews(df)))
    assert sorted((r.page_id, r.pos) for r in kept.collect()) == [(0, 1), (0, 2)]


def test_rejected_review_does_not_stop_the_page(spark):
    reviews = [review_html(), review_html(date=None), review_html()]
    df = frame(spark, [("B1", page(reviews))])
    kept = pages.recent_reviews(pages.normalize_reviews(pages.extract_reviews(df)))
    assert sorted(r.pos for r in kept.collect()) == [1, 3]


def test_reviews_outside_the_list_and_empty_pages(spark):
    df = frame(spark, [
        ("B1", page([], outside=review_html())),
        ("B2", "<html><body>" + review_html() + "</body></html>"),
        ("B3", page([review_html()], outside=review_html())),
        ("B4", '<div id="cm_cr-review_list"><div class="review-title">x</div></div>'),
    ])
    extracted = pages.extract_reviews(df).collect()
    assert [(r.page_id, r.pos) for r in extracted] == [(2, 1)]
    empty = sorted(r.page_id for r in pages.pages_without_reviews(df).collect())
    assert empty == [0, 1, 3]


def test_entities_nesting_and_void_tags(spark):
    body = "caf&eacute; &lt;3<br/>line<img src=x>two <b>bold <i>it</i></b>"
    df = frame(spark, [("B1", page([review_html(body=body, title="A &amp; B")]))])
    row = pages.extract_reviews(df).collect()[0]
    assert row.body == "café <3linetwo bold it"
    assert row.title == " A & B "


def _take_while(rows, min_year=2019):
    kept, by_page = [], {}
    for r in sorted(rows, key=lambda r: (r.page_id, r.pos)):
        by_page.setdefault(r.page_id, []).append(r)
    for pid, rs in by_page.items():
        for r in rs:
            year = r.reviewTime[-4:] if r.reviewTime else ""
            if not (year.isdigit() and int(year) >= min_year):
                break
            kept.append((pid, r.pos))
    return sorted(kept)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pages_tables(spark, request, which):
    tables = request.getfixturevalue(which)
    extracted = page_jobs.extracted_reviews(spark, tables).collect()
    by_page = {}
    for r in extracted:
        by_page.setdefault(r.page_id, []).append(r.pos)
        assert f"/product-reviews/{r.asin}/" in URL.format(asin=r.asin)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_page.values())
    all_pages = spark.read.parquet(os.path.join(tables, "review_pages.parquet"))
    with_html = {r.page_id for r in all_pages.where(F.col("html").isNotNull()).collect()}
    empty = {r.page_id for r in page_jobs.pages_without_reviews(spark, tables).collect()}
    assert empty | set(by_page) == with_html and not (empty & set(by_page))
    rejects = page_jobs.page_review_rejects(spark, tables).collect()
    normalized = page_jobs.normalized_reviews(spark, tables).collect()
    assert len(rejects) + len(normalized) == len(extracted)
    recent = page_jobs.recent_reviews(spark, tables).collect()
    assert sorted((r.page_id, r.pos) for r in recent) == _take_while(normalized)


def test_collect_pages_outputs(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "collect")
    accepted = page_jobs.collect_pages(
        spark.read.schema(PAGE_SCHEMA).parquet(os.path.join(odd_dir, "review_pages.parquet")), out)
    rows = accepted.collect()
    assert rows
    recent = {(r.page_id, r.pos) for r in page_jobs.recent_reviews(spark, odd_dir).collect()}
    assert {(r.page_id, r.pos) for r in rows} == recent
    for r in rows[:50]:
        decoded = json.loads(r.value)
        for key in ("asin", "reviewerID", "summary", "reviewTime", "verified", "reviewText", "vote"):
            assert decoded.get(key) == r[key]
        assert ("reviewerName" in decoded) == (r.reviewerName is not None)
    messages = spark.read.text(os.path.join(out, "messages")).count()
    assert messages == len(rows)
    page_jobs.collect_pages(
        spark.read.schema(PAGE_SCHEMA).parquet(os.path.join(odd_dir, "review_pages.parquet")), out)
    assert spark.read.text(os.path.join(out, "messages")).count() == len(rows)
    assert os.path.isdir(os.path.join(out, "rejects"))
    assert os.path.isdir(os.path.join(out, "empty_pages"))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_extraction_matches_tree_extractor(spark, request, which):
    from tests import html_tree
    tables = request.getfixturevalue(which)
    got = {}
    for r in page_jobs.extracted_reviews(spark, tables).collect():
        got.setdefault(r.page_id, []).append(r)
    pages_rows = spark.read.parquet(os.path.join(tables, "review_pages.parquet")).collect()
    fields = ("profile_href", "reviewer_name", "rating_text", "title", "date_text", "body",
              "vote_text", "badge")
    checked = 0
    for p in pages_rows:
        if p.html is None:
            continue
        want = html_tree.reviews(p.html)
        have = sorted(got.get(p.page_id, []), key=lambda r: r.pos)
        assert len(have) == len(want), p.page_id
        for h, w in zip(have, want):
            assert {f: h[f] for f in fields} == w
            checked += 1
    assert checked > 0


def _py_date(date_text):
    """reviewTime by the rule: text after the first whole word "on" and its space."""
    if date_text is None:
        return None
    i = 0
    while True:
        j = date_text.find("on ", i)
        if j < 0:
            return None
        before = date_text[j - 1] if j > 0 else ""
        if not (before.isalnum() or before == "_") and len(date_text) > j + 3:
            return date_text[j + 3:]
        i = j + 1


def _py_normalize(r):
    date = _py_date(r.date_text)
    if date is None:
        return "no_date", None
    if r.profile_href is None or "/profile/" not in r.profile_href:
        return "no_profile", None
    if r.rating_text is None:
        return "no_rating", None
    try:
        overall = float(r.rating_text[:3])
    except ValueError:
        overall = None
    if r.vote_text is None:
        vote = 0
    elif r.vote_text.startswith("One"):
        vote = 1
    else:
        digits = ""
        for ch in r.vote_text:
            if ch.isdigit() or (digits and ch == ","):
                digits += ch
            elif digits:
                break
        vote = int(digits.replace(",", "")) if digits.replace(",", "") else None
    return None, {
        "page_id": r.page_id, "pos": r.pos, "asin": r.asin,
        "reviewerID": r.profile_href.split("/profile/", 1)[1], "reviewerName": r.reviewer_name,
        "overall": overall, "summary": r.title.strip(), "reviewTime": date,
        "verified": r.badge == "Verified Purchase", "reviewText": r.body.strip(), "vote": vote}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_normalize_and_rejects_match_python_rules(spark, request, which):
    tables = request.getfixturevalue(which)
    extracted = page_jobs.extracted_reviews(spark, tables).collect()
    want_rejects, want_rows = {}, {}
    for r in extracted:
        reason, row = _py_normalize(r)
        if reason:
            want_rejects[(r.page_id, r.pos)] = reason
        else:
            want_rows[(r.page_id, r.pos)] = row
    got_rejects = {(r.page_id, r.pos): r.reason
                   for r in page_jobs.page_review_rejects(spark, tables).collect()}
    assert got_rejects == want_rejects
    got_rows = {(r.page_id, r.pos): r.asDict() for r in page_jobs.normalized_reviews(spark, tables).collect()}
    assert got_rows == want_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pages_without_reviews_match_tree_extractor(spark, request, which):
    from tests import html_tree
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(os.path.join(tables, "review_pages.parquet")).collect()
    want = {(r.page_id, r.url, r.status) for r in rows
            if r.html is not None and not html_tree.reviews(r.html)}
    got = {tuple(r) for r in page_jobs.pages_without_reviews(spark, tables).collect()}
    assert got == want


def test_page_scores_are_consistent(spark, odd_dir):
    scored = page_jobs.score_page_reviews(spark, odd_dir).collect()
    recent = {(r.page_id, r.pos): r.reviewText for r in page_jobs.recent_reviews(spark, odd_dir).collect()}
    assert {(r.page_id, r.pos) for r in scored} == set(recent)
    by_text = {}
    for r in scored:
        assert 0.0 <= r.p_helpful <= 1.0 and (r.prediction == 1.0) == (r.p_helpful > 0.5)
        by_text.setdefault(recent[(r.page_id, r.pos)], set()).add(round(r.p_helpful, 12))
    assert all(len(v) == 1 for v in by_text.values())

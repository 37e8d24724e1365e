"""Merging review sources into one table that holds every review once."""

import datetime
import json

import pytest

from reviewlens.functions import review_day
from reviewlens.plans import merging
from reviewlens.sources import read_line_table, read_messages, read_review_corpus


def votes_of(text):
    digits = str(text if text is not None else "").replace(",", "").strip()
    return int(digits) if digits.isascii() and digits.isdigit() else 0


def object_of(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def plain_merge(spark, tables):
    """Key -> (highest vote count, values of its copies), in plain Python."""
    merged = {}

    def add(review, day):
        reviewer = review.get("reviewerID")
        key = (reviewer if reviewer is None else reviewer.split("/")[0], review.get("asin"), day, review.get("reviewText"))
        votes, others = merged.setdefault(key, [0, set()])
        merged[key][0] = max(votes, votes_of(review.get("vote")))
        others.add((review.get("overall"), review.get("verified"), review.get("summary")))

    utc_day = lambda seconds: None if seconds is None else datetime.date(1970, 1, 1) + datetime.timedelta(seconds // 86400)
    for r in read_review_corpus(spark, tables).collect():
        add(r.asDict(), utc_day(r.unixReviewTime))
    for r in read_line_table(spark, tables).collect():
        if (review := object_of(r.line)) is not None:
            add(review, utc_day(review.get("unixReviewTime")))
    for r in read_messages(spark, tables).collect():
        if (review := object_of(r.value)) is not None:
            try:
                day = datetime.datetime.strptime(review.get("reviewTime") or "", "%B %d, %Y").date()
            except ValueError:
                day = None
            add(review, day)
    return merged


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_every_review_once(spark, request, which):
    tables = request.getfixturevalue(which)
    want, rows = plain_merge(spark, tables), merging.merge_review_sources(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        votes, others = want[tuple(r)[:4]]
        assert r.vote_count == votes and (r.overall, r.verified, r.summary) in others


def test_merging_again_and_in_parts(spark, sf_tiny, scratch_dir):
    corpus = merging.review_copies(read_review_corpus(spark, sf_tiny), review_day("unixReviewTime"))
    want = sorted(map(repr, merging.each_review_once(corpus).collect()))
    late, early = (corpus.where(f"review_day {sign} '2015-06-15'") for sign in (">=", "<"))
    nothing = corpus.limit(0)
    for part in (nothing, late, early, late, nothing):
        merging.merge_reviews(part, scratch_dir)
    merged = merging.read_merged_reviews(spark, scratch_dir).drop("month")
    assert sorted(map(repr, merged.collect())) == want


def test_a_broken_merge_changes_nothing(spark, sf_tiny, scratch_dir, monkeypatch):
    corpus = merging.review_copies(read_review_corpus(spark, sf_tiny), review_day("unixReviewTime"))
    merging.merge_reviews(corpus, scratch_dir)
    before = merging.read_merged_reviews(spark, scratch_dir).count()
    more = corpus.withColumn("reviewText", merging.F.lit("another text"))
    write = merging.write_text_file

    def fail_at_the_end(spark, path, text):
        if text:
            raise OSError("made up: the disk is full")
        write(spark, path, text)

    monkeypatch.setattr(merging, "write_text_file", fail_at_the_end)
    with pytest.raises(OSError):
        merging.merge_reviews(more, scratch_dir)
    assert merging.read_merged_reviews(spark, scratch_dir).count() == before

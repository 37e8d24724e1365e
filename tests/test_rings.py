"""Reviewer rings compared with a look at every pair."""

import random
from itertools import combinations

import pytest

from reviewlens.operators import rings
from reviewlens.plans import profile
from reviewlens.sources import read_review_corpus


def brute_rings(pairs, min_shared=3, min_share=0.25):
    bought = {}
    for reviewer, product in pairs:
        if reviewer is not None and product is not None:
            bought.setdefault(reviewer, set()).add(product)
    links = {r: set() for r in bought}
    for a, b in combinations(bought, 2):
        shared = len(bought[a] & bought[b])
        if shared >= min_shared and shared >= min_share * len(bought[a] | bought[b]):
            links[a].add(b)
            links[b].add(a)
    found, seen = set(), set()
    for start in links:
        if start in seen or not links[start]:
            continue
        ring, todo = set(), [start]
        while todo:
            at = todo.pop()
            if at not in ring:
                ring.add(at)
                todo.extend(links[at])
        seen |= ring
        found |= {(r, min(ring, key=lambda s: s.encode()), len(ring), len(links[r])) for r in ring}
    return found


def made_up_reviews():
    """Reviewers of few and of many products, popular products, copies of whole accounts, repeats and nulls."""
    rng = random.Random(5)
    rows = []
    for i in range(220):
        size = rng.choice([1, 2, 3, 4, 5, 6, 9, 30])
        bought = {f"p{int(rng.paretovariate(0.6)) % 80}" for _ in range(size)}
        # The odd letter sorts differently by code point and by UTF-16 unit.
        names = [f"{rng.choice(['r', 'R', '￮', '\U0001f600'])}{i}-{copy}" for copy in range(rng.choice([1, 1, 1, 4]))]
        rows += [(name, p) for name in names for p in bought]
    return rows + rows[:50] + [(None, "p1"), ("r0", None), ("", "p1"), ("", "p2"), ("", "p3")]


@pytest.mark.parametrize("common, active", [(200, 100), (1, 100), (3, 5), (0, 0)])
def test_pairs_do_not_depend_on_how_they_are_looked_up(spark, monkeypatch, common, active):
    monkeypatch.setattr(rings.similar_owners, "__defaults__", (3, 0.25, common, active))
    rows = made_up_reviews()
    got = [tuple(r) for r in rings.reviewer_rings(spark.createDataFrame(rows, "reviewerID string, asin string")).collect()]
    want = brute_rings(rows)
    assert len(want) > 50 and len(got) == len(want) and set(got) == want


def test_other_limits_and_empty_tables(spark):
    rows = made_up_reviews()
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string")
    assert {tuple(r) for r in rings.reviewer_rings(reviews, 2, 0.6).collect()} == brute_rings(rows, 2, 0.6)
    assert rings.reviewer_rings(reviews.limit(0)).collect() == []


def test_reviewers_who_meet_by_chance_are_not_compared_in_full(spark, monkeypatch):
    # Any two of these 169 reviewers share at most one product; thousands of pairs share one.
    rows = [(f"r{i}-{j}", f"p{c}-{(i * c + j) % 13}") for i in range(13) for j in range(13) for c in range(6)]
    rows += [("ring", p) for r, p in rows if r == "r3-4"][1:] + [("ring", "own")]
    rows += [(f"busy{k}", f"m{i + 50 * k}") for k in range(2) for i in range(200)]
    compared, keep = [], rings.keep

    def counting(df, name):
        kept = keep(df, name)
        if name == "reviewer-pairs":
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(rings, "keep", counting)
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string")
    want = {("r3-4", "r3-4", 2, 1), ("ring", "r3-4", 2, 1), ("busy0", "busy0", 2, 1), ("busy1", "busy0", 2, 1)}
    assert {tuple(r) for r in rings.reviewer_rings(reviews).collect()} == brute_rings(rows) == want
    assert len(compared) == 1 and 2 <= compared[0] < 169


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rings_of_the_corpus(spark, request, which):
    tables = request.getfixturevalue(which)
    want = brute_rings([(r.reviewerID, r.asin) for r in read_review_corpus(spark, tables).select("reviewerID", "asin").collect()])
    assert {tuple(r) for r in profile.reviewer_rings(spark, tables).collect()} == want

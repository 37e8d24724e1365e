"""Helpfulness votes: parsing, labels and the report buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report buckets of a per-key count (reviews per reviewer, per product, ...):
# (largest count in the bucket, label); larger counts fall in ">20".
# The first edge is inclusive of everything below it, so 20 itself is ">20".
ACTIVITY_BUCKETS = ((5, "5"), (9, "10"), (14, "15"), (19, "20"))
ACTIVITY_OVERFLOW = ">20"

# Vote buckets: (largest vote count in the bucket, label); larger counts and
# votes that are not whole numbers fall in ">1000"; a NULL vote is "0".
VOTE_BUCKETS = (
    (5, "5"),
    (9, "10"),
    (19, "20"),
    (49, "50"),
    (99, "100"),
    (199, "200"),
    (499, "500"),
    (999, "1000"),
)
VOTE_OVERFLOW = ">1000"
NO_VOTE = "0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_count(vote: str | Column = "vote", strip_commas: bool = True) -> Column:
    """Vote text as a number: commas removed, outer white space ignored.

    Only base-10 whole numbers parse (``"1,234"`` -> 1234, ``" 12"`` -> 12);
    empty text, ``n/a`` or ``3.0`` give NULL.  The check is explicit so the
    result does not depend on the session's ANSI setting.
    """
    text = _col(vote).cast("string")
    if strip_commas:
        text = F.regexp_replace(text, ",", "")
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def has_vote(vote: str | Column = "vote") -> Column:
    """True for reviews that carry any vote text at all."""
    return _col(vote).isNotNull()


def _bucket(n: Column, edges, overflow: str) -> Column:
    expr = None
    for upper, label in edges:
        expr = F.when(n <= upper, label) if expr is None else expr.when(n <= upper, label)
    return expr.otherwise(overflow)


def activity_bucket(n: str | Column) -> Column:
    """Five-way bucket of a per-key count: 5, 10, 15, 20 or >20."""
    return _bucket(_col(n), ACTIVITY_BUCKETS, ACTIVITY_OVERFLOW)


def vote_bucket(vote: str | Column = "vote", strip_commas: bool = True) -> Column:
    """Ten-way vote bucket; NULL is "0", unparseable text lands in ">1000"."""
    v = _col(vote)
    n = vote_count(v, strip_commas)
    return F.when(v.isNull(), NO_VOTE).otherwise(_bucket(n, VOTE_BUCKETS, VOTE_OVERFLOW))


def vote_bucket_of_count(n: str | Column) -> Column:
    """Vote bucket of an already numeric vote (NULL is "0")."""
    n = _col(n)
    return F.when(n.isNull(), NO_VOTE).otherwise(_bucket(n, VOTE_BUCKETS, VOTE_OVERFLOW))


def helpful_label(vote: str | Column = "vote", threshold: int = 10,
                  strip_commas: bool = True) -> Column:
    """1 when the vote count exceeds ``threshold``, 0 when there is no vote.

    Votes of ``threshold`` or less, and vote text that is no whole number,
    give NULL: such reviews are left out of training.
    """
    v = _col(vote)
    return (F.when(v.isNull(), F.lit(0))
            .when(vote_count(v, strip_commas) > threshold, F.lit(1))
            .cast("int"))

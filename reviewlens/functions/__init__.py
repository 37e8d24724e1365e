"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from reviewlens.functions.votes import (
    ACTIVITY_BUCKETS,
    VOTE_BUCKETS,
    activity_bucket,
    has_vote,
    helpful_label,
    vote_bucket,
    vote_count,
)
from reviewlens.functions.fields import (
    category_from_seed_file,
    category_from_source_file,
    normalize_text,
    review_day,
    review_day_text,
    strip_whitespace,
)

__all__ = [
    "ACTIVITY_BUCKETS",
    "VOTE_BUCKETS",
    "activity_bucket",
    "category_from_seed_file",
    "category_from_source_file",
    "has_vote",
    "helpful_label",
    "normalize_text",
    "review_day",
    "review_day_text",
    "strip_whitespace",
    "vote_bucket",
    "vote_count",
]

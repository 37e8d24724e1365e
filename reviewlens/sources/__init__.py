"""Declared schemas, readers and writers for review data."""

from reviewlens.sources.schemas import (
    MESSAGE_SCHEMA,
    PAGE_SCHEMA,
    REVIEW_CORPUS_SCHEMA,
    REVIEW_JSON_SCHEMA,
    SEED_TABLE_SCHEMA,
)
from reviewlens.sources.tables import (
    read_line_table,
    read_messages,
    read_pages,
    read_review_corpus,
    read_seed_table,
    table_path,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "PAGE_SCHEMA",
    "REVIEW_CORPUS_SCHEMA",
    "REVIEW_JSON_SCHEMA",
    "SEED_TABLE_SCHEMA",
    "read_line_table",
    "read_messages",
    "read_pages",
    "read_review_corpus",
    "read_seed_table",
    "table_path",
]

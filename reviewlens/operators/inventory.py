"""Which keys JSON payloads contain, and with which types, without a schema."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the walk with the task closure, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


class _Members(dict):
    """An object that keeps the values of repeated keys."""

    def __init__(self, pairs):
        super().__init__()
        self.pairs = pairs


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def paths_of(payload: str | None) -> set[tuple[str, str]]:
    """(path, type) of every value in one JSON object; ("", "invalid") for anything else."""
    try:
        found = json.loads(payload or "", object_pairs_hook=_Members, parse_constant=_refuse, parse_int=float)
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, _Members):
        return {("", "invalid")}
    seen, left = set(), [("", found)]
    while left:
        path, value = left.pop()
        kind = "object" if isinstance(value, _Members) else TYPES[type(value)]
        seen.add((path, kind))
        if kind == "object":
            left += [(f"{path}/{key}", own) for key, own in value.pairs]
        elif kind == "array":
            left += [(f"{path}/*", own) for own in value]
    return seen


def _count_paths(batches: Iterable[pa.RecordBatch]):
    seen: Counter = Counter()
    for batch in batches:
        for source, payload in zip(*(c.to_pylist() for c in batch.columns)):
            seen.update((source, *found) for found in paths_of(payload))
    text = lambda values: pa.array([v if v is None else v.encode("utf-8", "replace").decode() for v in values], pa.string())
    yield pa.RecordBatch.from_arrays([*[text([key[i] for key in seen]) for i in range(3)],
                                      pa.array(list(seen.values()), pa.int64())], names=["source", "path", "type", "n"])


def field_inventory(payloads: DataFrame) -> DataFrame:
    """Payloads per ``source``, ``path`` and ``type``, from (source, value) rows.

    A path joins keys with ``/``; ``*`` stands for the elements of a list, and
    the payload itself has the empty path.  A payload counts once for a path
    and type, however many such values it has.  Payloads that are not one JSON
    object are of type ``invalid``.  Only counts leave a task.
    """
    return (payloads.select("source", "value").mapInArrow(_count_paths, "source string, path string, type string, n bigint")
            .groupBy("source", "path", "type").agg(F.sum("n").cast("bigint").alias("n")))

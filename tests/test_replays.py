"""Compact replay state: runs of offsets instead of one entry for each message."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.streaming.replays import BLOCK, FirstDeliveries, runs_of, seen_places


class OneBlock:
    """A state handle that holds one value, as the processor asks for."""

    def __init__(self):
        self.value = None

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def deliver(processor, offsets):
    rows = pd.DataFrame({"partition": 0, "offset": np.array(offsets, np.int64), "block": 0})
    return [o for part in processor.handleInputRows((0, 0), iter([rows[:3], rows[3:]]), None) for o in part["offset"]]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40) | st.integers(BLOCK - 3, BLOCK - 1), max_size=12), max_size=6))
def test_every_offset_passes_once(batches):
    processor, seen = FirstDeliveries(), set()
    processor.init(OneBlock())
    for offsets in batches:
        passed = deliver(processor, offsets)
        assert sorted(passed) == sorted(set(offsets) - seen)
        seen.update(offsets)
    if batches:
        assert set(np.flatnonzero(seen_places(*processor.runs.get()))) == seen


def test_state_of_gapless_offsets_stays_constant():
    processor, sizes = FirstDeliveries(), []
    processor.init(OneBlock())
    for start in range(0, BLOCK, BLOCK // 8):
        assert len(deliver(processor, range(start, start + BLOCK // 8))) == BLOCK // 8
        sizes.append([len(part) for part in processor.runs.get()])
    assert sizes == [[1, 1]] * 8
    assert processor.runs.get() == ([0], [BLOCK])
    assert runs_of(np.zeros(BLOCK, bool)) == ([], [])

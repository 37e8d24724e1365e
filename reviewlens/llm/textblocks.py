"""Vectorised fingerprints of the words and bytes of many texts at once.

A batch of texts is handled as one byte buffer with document offsets.  Word
and window fingerprints join two polynomial hashes modulo the prime 2**31 - 1,
taken from running sums, so their cost per byte does not depend on the window
length.  Equal sequences always have equal fingerprints; two unequal ones of n
codes collide with a chance of at most about (n / 2**31)**2.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PRIME, _PRIME_BITS = np.uint64((1 << 31) - 1), np.uint64(31)
_BASES = (1_640_531_527, 1_318_699_153)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_powers: dict[int, np.ndarray] = {}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX_B)


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(1, dtype=np.uint64)
        while len(known) < max(n, 1 << 16):
            step = np.uint64(pow(base, len(known), int(_PRIME)))
            known = np.concatenate([known, known * step % _PRIME])
        _powers[base] = known
    return known[:n]


def _fold(x: np.ndarray) -> np.ndarray:
    """Numbers of the same remainder modulo the prime with 31 bits fewer, down to 32; changes ``x``."""
    high = x >> _PRIME_BITS
    x &= _PRIME
    x += high
    return x


class Fingerprints:
    """Fingerprints of any ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._lanes = []
        for lane, base in enumerate(_BASES):
            terms = codes >> np.uint64(lane * 31)
            terms &= _PRIME
            terms *= _power(base, n)
            # Folded terms have 32 bits, so the sums of up to 2**31 codes fit.
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_fold(terms), out=sums[1:])
            self._lanes.append((sums, _power(pow(base, -1, int(_PRIME)), n + 1)))

    def _joined(self, starts, ends) -> np.ndarray:
        joined = None
        for sums, down in self._lanes:
            rest = _fold(sums[ends] - sums[starts])
            rest *= down[starts]
            rest = _fold(_fold(rest))
            rest -= _PRIME * (rest >= _PRIME)
            joined = rest if joined is None else joined << _PRIME_BITS | rest
        return joined

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprint of codes[start:end] for each pair; lengths take part."""
        return mix(self._joined(starts, ends) + (ends - starts).astype(np.uint64) * _MIX_B)

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of every run of ``width`` codes, by its first position."""
        n = len(self._lanes[0][0])
        if n <= width:
            return np.zeros(0, dtype=np.uint64)
        return mix(self._joined(slice(0, n - width), slice(width, n)) + np.uint64(width * int(_MIX_B) % (1 << 64)))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, n + 1 offsets); a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


class Words:
    """The words of a batch of texts: byte ranges, fingerprints and owners.

    ``first[d]:first[d + 1]`` are the words of text ``d``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~IS_SPACE[data]
        # Two texts may touch: a word also starts where a text starts.
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[inside[edges + 1] & inside[edges]]
        opens[edges] = True
        closes[edges] = True
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = Fingerprints(_BYTE_CODES[data]).ranges(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, fingerprint) of every run of ``width`` words within one text."""
        found = Fingerprints(self.hashes).windows(width)
        if not len(found):
            return np.zeros(0, dtype=np.int64), found
        text_end = np.repeat(self.first[1:], np.diff(self.first))[:len(found)]
        at = np.flatnonzero(np.arange(len(found)) + width <= text_end)
        return at, found[at]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others as they are."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper * np.uint8(32)).astype(np.uint8)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte, as :class:`Fingerprints` takes them."""
    return _BYTE_CODES[data]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the ranges start:end."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps[:n]) > 0


def batches_of(table_or_batches, size: int):
    """Record batches of at most ``size`` rows."""
    for batch in table_or_batches:
        for at in range(0, max(1, batch.num_rows), size):
            part = batch.slice(at, size)
            if part.num_rows:
                yield part

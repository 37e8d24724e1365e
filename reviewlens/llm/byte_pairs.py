"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Of all token sequences that spell a byte string, byte-pair merging yields one,
and its prefixes are the encodings of the string's prefixes.  So each byte
prefix has exactly one valid last token: the one that is a result of merging
itself and that merging does not join with, or take bytes from, the last token
of the prefix before it.  The table of last tokens gives the whole encoding by
stepping back from the end; appending bytes only adds entries, and after an
edit only entries behind it are computed anew.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encodings of pieces that a Python worker remembers.
REMEMBERED = 300_000
_NEVER = 1 << 62


class BytePairs:
    """The tokens of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spelling = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple | None] = {}

    @classmethod
    def parse(cls, lines: bytes) -> BytePairs:
        """From the text of a rank file: a base64 token and its rank on each line."""
        return cls({base64.b64decode(t): int(i) for t, i in map(bytes.split, lines.splitlines()) if t})

    def merged(self, text: bytes, down_to: int = 1) -> list[bytes]:
        """Plain byte-pair merging of a short string, lowest rank first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int) -> tuple | None:
        """What stands at a token's right and left edge while it is being merged.

        Each side is a list of (bytes, rank of the merge that takes them in).
        None if merging the token's bytes does not yield the token.
        """
        if token in self._edges:
            return self._edges[token]
        text, found = self.spelling[token], None
        halves = self.merged(text, 2)
        if len(text) == 1:
            found = [(text, _NEVER)], [(text, _NEVER)]
        elif len(halves) == 2:
            left, right = (self._edge(self.ranks[h]) for h in halves)
            found = ([*right[0][:-1], (halves[1], token), (text, _NEVER)],
                     [*left[1][:-1], (halves[0], token), (text, _NEVER)])
        self._edges[token] = found
        return found

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves these two tokens as they are, side by side."""
        known = self._pairs.get((before, token))
        if known is None:
            if len(self._pairs) > 1_000_000:
                self._pairs.clear()
            known = self._pairs[before, token] = self._stay_apart(self._edge(before)[0], self._edge(token)[1])
        return known

    def _stay_apart(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, _NEVER)
            # Of equal ranks the leftmost merge comes first.
            if across < a_ends and across <= b_ends and across != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, text: bytes, last: list[int]) -> list[int]:
        """Completes ``last``, the last token of each prefix of ``text``, in place.

        Entries already there must be right; to encode after an edit, cut the
        list to the bytes before it.
        """
        ranks, edges, pairs, may_follow = self.ranks, self._edges, self._pairs, self._may_follow
        for end in range(len(last) + 1, len(text) + 1):
            # Only one token is valid, so the order of trying does not matter.
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = ranks.get(text[start:end])
                if token is None or not (edges.get(token) or self._edge(token)):
                    continue
                if not start:
                    break
                before = last[start - 1]
                known = pairs.get((before, token))
                if known or (known is None and may_follow(before, token)):
                    break
            else:
                raise ValueError(f"no token spells byte {text[end - 1]}")
            last.append(token)
        return last

    def tokens(self, text: bytes, last: list[int]) -> list[int]:
        """The encoding that a complete table of last tokens stands for."""
        out, end = [], len(text)
        while end:
            out.append(last[end - 1])
            end -= len(self.spelling[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """One piece between splits; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.tokens(piece, self.extend(piece, []))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))


class _Pieces:
    """Packed ids of the pieces met so far; the longest unused go when there are too many."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.known, self.older = pairs, {}, {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of texts that are already split.

        New pieces are taken in order, so that each continues the table of the
        one before it behind their common prefix.
        """
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set().union(*texts).difference(known)
        known.update((p, older[p]) for p in new & older.keys())
        before, last = b"", []
        for piece in sorted(p.encode() for p in new.difference(older)):
            token = self.pairs.ranks.get(piece)
            if token is None:
                shared = 0
                for a, b in zip(before, piece):
                    if a != b:
                        break
                    shared += 1
                before, last = piece, self.pairs.extend(piece, last[:shared])
                ids = self.pairs.tokens(piece, last)
            else:
                ids = [token]
            known[piece.decode()] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in texts]


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> _Pieces:
    return _Pieces(BytePairs.parse(ranks))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = PATTERN,
                 prefix: str = "") -> DataFrame:
    """Adds ``ids`` (token ids as little-endian unsigned 32-bit integers), ``n_tokens``
    and ``decoded`` (the bytes that the ids spell) to every row.

    Splits each whole text by ``pattern`` and encodes the pieces separately,
    without special tokens.  A null or empty text has no tokens.  ``prefix``
    goes before the names of the new columns where ``docs`` has such names
    itself; all other columns are kept as they are.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [prefix + n for n in ("ids", "n_tokens", "decoded")]
    if clash := set(names) & set(docs.columns):
        raise ValueError(f"choose a prefix; the table already has {sorted(clash)}")

    def encode(batches):
        pieces, split = _pieces(shared.value), regex.compile(pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pieces.encode([split.findall(t) if t else [] for t in part.column(text).to_pylist()])
                decoded = [pieces.pairs.decode(np.frombuffer(i, dtype="<u4")) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(decoded, pa.binary())], names=[*part.schema.names, *names])

    added = [T.StructField(n, t) for n, t in zip(names, (T.BinaryType(), T.LongType(), T.BinaryType()))]
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every text of ``documents``, decodes it again, and digests ids and bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

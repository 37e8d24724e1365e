"""Transducers, and source differences against plain counting."""

import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import source_divergence
from reviewlens.llm.source_divergence import source_differences, terms
from reviewlens.llm.transducer import Transducer


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", max_size=6).map(str.encode)), st.lists(st.text("abcé", max_size=7).map(str.encode)))
def test_ranks_follow_byte_order(words, others):
    ordered = sorted(words)
    transducer = Transducer.from_bytes(Transducer.build(ordered).to_bytes())
    asked = ordered + others
    assert transducer.ranks(asked).tolist() == [ordered.index(w) if w in words else -1 for w in asked]


def test_equal_endings_share_states():
    words = sorted(f"{a}{b}ing".encode() for a in "abcdefgh" for b in "klmnop")
    assert len(Transducer.build(words).final) == 6


def test_terms_do_not_depend_on_pieces(monkeypatch):
    text = "Ab1é_ß Ünder-Case" * 50
    whole = list(terms(text.encode()))
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 5)
    pieces = [t for some in terms(text.encode()) for t in some]
    assert pieces == whole[0] and len(set(pieces)) > 3


def by_rule(rows, least, top):
    docs = [tuple(x or "" for x in r) for r in rows]
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    out = []
    for lang in {d[1] for d in docs}:
        seen, counts = Counter(), defaultdict(Counter)
        for text, own, source in docs:
            if own == lang:
                seen.update(set(split(text)))
                counts[source].update(split(text))
        kept = sorted((t for t, n in seen.items() if n >= least), key=str.encode)

        def shares(c):
            total = sum(c[t] for t in kept)
            return [1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept]
        usual, share = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = [(sum(abs(a - b) for a, b in zip(share[s], share[o])), o) for o in counts if o != s]
            told = [(p - q, t) for t, p, q in zip(kept, share[s], usual) if counts[s][t] and p > q]
            for part, found in (("pair", pairs), ("term", told)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                        if part == "pair" or i < top]
    return sorted(out)


def test_matches_plain_counting(frame, monkeypatch):
    rnd = random.Random(5)
    words = ["the", "The", "é", "É", "naïve", "a", "b", "ab", "abc", "ﬀ", "𝒳", "zz", "don't", "x1y"]
    rows = [(" ".join(rnd.choices(words, range(1, 15), k=rnd.randrange(30))), rnd.choice(["en", "fr", None]),
             rnd.choice(["s", "t", "é", "", None])) for _ in range(150)]
    rows += [("zz " * 100_000, "en", "s"), ("", "en", "empty"), (None, "xx", "lone"), (None, "xx", "other"), ("rare", "yy", "s")]
    docs = frame([(*r, 1) for r in rows], "text string, lang string, source string, rank int")
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(source_divergence, "PASS_BYTES", 3000)
    monkeypatch.setattr(source_divergence, "GROUP_SHARES", 8)
    got = sorted(map(tuple, source_differences(docs, 10, 4).collect()))
    assert got == by_rule(rows, 10, 4)
    assert source_differences(docs.limit(0)).count() == 0

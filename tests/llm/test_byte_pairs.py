"""Encoding against the tokenizer library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken

from reviewlens.llm.byte_pairs import PATTERN, RANKS_FILE, BytePairs, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANKS_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no rank file")


@pytest.fixture(scope="module")
def pairs():
    with open(PATH, "rb") as f:
        return BytePairs.parse(f.read())


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def odd_texts():
    rnd = random.Random(5)
    letters = "etaoin shrdlu éñß日本語 \n\t'sll0123456789$%😀\u0000 "
    return [None, "", " ", "<|endoftext|>", "a" * 3000, "don't  stop", "\r\n\n x", "Ouwhea thonre",
            *("".join(rnd.choice(letters) for _ in range(rnd.randrange(200))) for _ in range(300))]


def test_same_ids_as_the_library_and_exact_round_trip(frame, library):
    texts = odd_texts()
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, PATH).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.ids) // 4


def test_appends_and_edits_reuse_the_table(pairs):
    text = b"thoninthereouingly"
    last = pairs.extend(text, [])
    longer = text + b"andmore"
    assert pairs.extend(longer, list(last)) == pairs.extend(longer, [])
    edited = text[:9] + b"X" + text[10:]
    assert pairs.extend(edited, last[:9]) == pairs.extend(edited, [])


def test_clashing_columns_and_empty_table(frame):
    docs = frame([(1, "a b")], "ids long, text string")
    with pytest.raises(ValueError):
        encode_texts(docs, PATH)
    assert encode_texts(docs, PATH, prefix="bpe_").first().bpe_n_tokens == 2
    assert encode_texts(docs.limit(0), PATH, prefix="bpe_").count() == 0

"""Personal data against a direct reading of the patterns.  All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from reviewlens.llm.private_data import find_private_data, masked


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_rule(text):
    text, out = text or "", []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_match_the_patterns_on_odd_rows(frame):
    rnd = random.Random(8)
    parts = ["a@b.c", "@", ".", "x_y@z-1.example.com", "_", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", " ", "-", "é", "😀", "\n",
             "4111111111111111", "4111 1111 1111 1111", "4111-1111--1111", "+1 (555) 010-0199", "+", "0", "12", "(", "%", "~"]
    texts = [None, "", "9" * 20000, "a." * 20000 + "@", "x@" + "a." * 9000 + "b", "+1 2" + " " * 50]
    texts += ["".join(rnd.choice(parts) for _ in range(rnd.randrange(14))) for _ in range(600)]
    rows = find_private_data(frame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(x.kind, x.start, x.end) for x in r.base] == by_rule(texts[r.doc_id]), texts[r.doc_id]


def test_learned_contexts_add_numbers_and_masking_hides_them(frame):
    texts = [f"please call +1 555 010 0{i}" for i in range(100, 120)] + ["please call 555 010 0199 now", "order 555 010 0198"]
    docs = frame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = find_private_data(docs).where("size(found) > size(base)")
    assert [(r.doc_id, [x.value for x in r.found]) for r in found.collect()] == [(20, ["555_010_0199"])]
    hidden = docs.join(found, "doc_id").select(masked(F.col("text"), F.col("found")).alias("t")).first().t
    assert hidden == "please call [PHONE] now"
    assert find_private_data(docs.limit(0)).count() == 0


def test_contexts_lead_on_but_not_to_numbers_of_another_shape(frame):
    numbers = [f"555 010 0{i}" for i in range(100, 140)]
    # "please call" is sure from its seeds; its other numbers make "reach me at" sure, which finds the last one.
    texts = [f"please call +1 555 020 0{i} now" for i in range(100, 150)] + [f"please call {n} now" for n in numbers[:8]]
    texts += [f"reach me at {n} today" for n in numbers[:8]] + ["reach me at 555 010 0999 today"]
    # Cards in a common context, beside numbers that fail the card check or are too long for a phone.
    texts += [f"paid with {c} here" for c in range(4111111111111000, 4111111111112000) if luhn(str(c))]
    texts += ["paid with 4111111111111112 here", "paid with 378282246310005 here", "paid with 378282246310006 here",
              "please call 4111111111111112 now"]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    found = find_private_data(docs).where("size(found) > size(base)").collect()
    added = {texts[r.doc_id]: [x.kind for x in r.found] for r in found}
    want = {t: ["phone"] for t in texts if " 555 010 0" in t} | {"paid with 378282246310005 here": ["card"]}
    assert added == want

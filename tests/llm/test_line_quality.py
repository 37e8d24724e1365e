"""Quality counts against a direct reading of their rules, and the line verdict."""

import random
import re
from collections import Counter

from reviewlens.llm.line_quality import judge_quality


def by_rule(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    seen, inside = Counter(windows), set()
    for i, x in enumerate(windows):
        if seen[x] > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(w) < 10 or 100 * len(inside) > 20 * len(w))


def test_counts_match_the_rules_on_odd_rows(frame):
    rnd = random.Random(9)
    pieces = ["a", "é日", "b#", "$x", "\n", " ", "\n\n", "\t", "w w w w w w", "\r\n", "long line here\n", "|"]
    rows = [(1, None, None), (2, "", "s"), (None, "\n", "s"), (4, "x\nx\nx", "s"), (4, "x\n x\nx ", None)]
    rows += [(i, " ".join(rnd.choice(pieces) for _ in range(rnd.randrange(60))), f"s{i % 3}") for i in range(10, 200)]
    got = judge_quality(frame(rows, "doc_id long, text string, source string")).collect()
    want = sorted(((d, *by_rule(t)) for d, t, _ in rows), key=str)
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got), key=str) == want
    assert all(not r.kept or not r.base_failed for r in got)


def test_rejects_pages_of_boilerplate_and_keeps_copies(frame):
    notice = "this menu line stands on every single page of the whole site"
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(i, f"{notice}\n{own(i)}", "a", 0) for i in range(30)]
    rows += [(100, f"{notice.upper()}\nshort rest", "a", 0), (101, f"{notice}\nshort rest", "b", 0)]
    rows += [(200 + i, own(-1) + "\n" + own(-2), "a", 0) for i in range(20)]
    docs = frame(rows, "doc_id long, text string, source string, row int")
    rejected = {r.doc_id for r in judge_quality(docs, most_documents=10).where("not kept").collect()}
    assert rejected == {100}
    assert judge_quality(docs.limit(0)).count() == 0


def test_boilerplate_leaves_the_text(frame):
    menu = "Home  Products Prices News Contact"
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    rows = [(i, f"{menu}\n\n{own(i)}\n{menu.upper()}\nlast {i}", "a") for i in range(30)] + [(99, f"{menu}\n{own(99)}", "b"), (100, None, "a")]
    texts = {r.doc_id: r.text for r in judge_quality(frame(rows, "doc_id long, text string, source string"), most_documents=10).collect()}
    assert texts == {i: f"\n{own(i)}\nlast {i}" for i in range(30)} | {99: rows[30][1], 100: None}


def test_menu_pages_are_rejected_and_copies_are_spared(frame):
    menu = ["home products prices news contact us", "imprint privacy terms help jobs press"]
    own = lambda name, n: [f"{name}x{j}" for j in range(n)]
    rows = [(i, "\n".join([*menu, " ".join(own(f"p{i}", 5))]), "a") for i in range(60)]
    article, end = own("article", 60), " ".join(own("end", 60))
    rows += [(100 + i, " ".join(article) + "\n" + end, "a") for i in range(20)]
    # Copies with one word changed in the first line still are copies.
    rows += [(200 + i, " ".join([*article[:i], "changed", *article[i + 1:]]) + "\n" + end, "a") for i in range(20)]
    judged = judge_quality(frame(rows, "doc_id long, text string, source string"), most_documents=15).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(60))
    assert {r.boilerplate_words for r in judged if r.doc_id >= 100} == {0}


def test_the_limit_grows_with_the_host(frame):
    def host(pages):
        rows = []
        for i in range(pages):
            own = " ".join(f"w{i}x{j}" for j in range(12))
            rows.append((i, "\n".join([own, *["menu of every page"] * (i % 2 == 0), *["see you soon"] * (i % 10 == 0)]), "a"))
        return frame(rows, "doc_id long, text string, source string")
    for pages in (100, 200, 400):
        judged = judge_quality(host(pages), most_documents=5, most_share=0.2).collect()
        assert {r.boilerplate_words for r in judged if r.doc_id % 2 == 0} == {4}
        assert {r.boilerplate_words for r in judged if r.doc_id % 2} == {0}

"""A second, tree-based review extractor used to cross-check the page job.

It builds a small element tree with a regex tokenizer and answers the same
questions by searching the tree, so it shares no code with the library.
"""

import html
import re

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
TOKEN = re.compile(r"<!--.*?-->|<!\w[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+)",
                   re.S)
ATTR = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    @property
    def classes(self):
        return self.attrs.get("class", "").split()


def parse(markup):
    root = Node("#root", {}, None)
    cur = root
    for m in TOKEN.finditer(markup):
        closing, tag, rest, text = m.groups()
        if text is not None:
            cur.children.append(html.unescape(text))
        elif tag is None:
            continue
        elif closing:
            node = cur
            while node is not root and node.tag != tag.lower():
                node = node.parent
            if node is not root:
                cur = node.parent
        else:
            attrs = {}
            for a, v in ATTR.findall(rest or ""):
                attrs[a.lower()] = html.unescape(v[1:-1] if v[:1] in "\"'" else v)
            node = Node(tag.lower(), attrs, cur)
            cur.children.append(node)
            if tag.lower() not in VOID and not (rest or "").rstrip().endswith("/"):
                cur = node
    return root


def walk(node):
    for child in node.children:
        if isinstance(child, Node):
            yield child
            yield from walk(child)


def texts(node):
    for child in node.children:
        if isinstance(child, Node):
            yield from texts(child)
        else:
            yield child


def first(node, pred):
    return next((n for n in walk(node) if pred(n)), None)


def reviews(markup):
    root = parse(markup)
    out = []
    for lst in (n for n in walk(root) if n.attrs.get("id") == "cm_cr-review_list"):
        out = [n for n in walk(lst) if "review" in n.classes]
        break
    rows = []
    for rev in out:
        prof = first(rev, lambda n: "a-profile" in n.classes)
        href = None
        if prof is not None:
            href = prof.attrs.get("href")
            if href is None:
                link = first(prof, lambda n: "href" in n.attrs)
                href = link.attrs["href"] if link is not None else None

        def all_text(cls):
            n = first(rev, lambda x: cls in x.classes)
            return None if n is None else "".join(texts(n))

        rating = first(rev, lambda n: "review-rating" in n.classes)
        rating_text = None
        if rating is not None:
            rating_text = next(iter(texts(rating)), None)
        badge = first(rev, lambda n: n.tag == "span" and n.attrs.get("data-hook") == "avp-badge")

        def joined(cls):
            nodes = [n for n in walk(rev) if cls in n.classes
                     and not any(cls in a.classes for a in ancestors(n, rev))]
            return "".join("".join(texts(n)) for n in nodes)

        rows.append({"profile_href": href, "reviewer_name": all_text("a-profile-name"),
                     "rating_text": rating_text, "title": joined("review-title"),
                     "date_text": all_text("review-date"), "body": joined("review-text-content"),
                     "vote_text": all_text("cr-vote-text"),
                     "badge": None if badge is None else "".join(texts(badge))})
    return rows


def ancestors(node, stop):
    node = node.parent
    while node is not None and node is not stop:
        yield node
        node = node.parent

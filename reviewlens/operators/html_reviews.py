"""Per-page HTML walk that pulls raw review fields out of a review list.

This is the one piece of per-row Python in the library; it runs inside
``mapInPandas`` on executors and uses only the standard library's HTML
tokenizer.  It walks the markup once, keeping a stack of open elements, and
records, for every element carrying the class token ``review`` inside the
element whose id is ``cm_cr-review_list``:

* ``profile_href``: the href of the first ``a-profile`` element (or of the
  first link inside it);
* ``reviewer_name``, ``date_text``, ``badge``, ``vote_text``: all text of the
  first ``a-profile-name``, ``review-date``, ``span[data-hook=avp-badge]``
  and ``cr-vote-text`` element;
* ``rating_text``: the first text node under ``review-rating``;
* ``title`` and ``body``: all text under ``review-title`` and
  ``review-text-content``, joined with nothing between pieces ("" if absent).

Reviews inside a review, such as those after one that is never closed, are
reviews of their own.  An element written as ``<div/>`` is empty.  Entities are
decoded; nothing is trimmed.  A page without reviews yields one
marker row whose ``pos`` is None.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pandas as pd

REVIEW_LIST_ID = "cm_cr-review_list"
REVIEW_CLASS = "review"
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})

# Field -> how its element is recognised: ("class", token) or ("hook", value).
FIRST_TEXT_FIELDS = {
    "reviewer_name": ("class", "a-profile-name"),
    "date_text": ("class", "review-date"),
    "badge": ("hook", "avp-badge"),
    "vote_text": ("class", "cr-vote-text"),
}
JOINED_TEXT_FIELDS = {
    "title": ("class", "review-title"),
    "body": ("class", "review-text-content"),
}
RATING_CLASS = "review-rating"
PROFILE_CLASS = "a-profile"

OUTPUT_FIELDS = ("profile_href", "reviewer_name", "rating_text", "title", "date_text", "body",
                 "vote_text", "badge")


def _matches(rule, tag, classes, attrs) -> bool:
    kind, value = rule
    if kind == "class":
        return value in classes
    return tag == "span" and attrs.get("data-hook") == value


class _Review:
    """What has been read of one review element."""

    def __init__(self):
        self.fields = dict.fromkeys(OUTPUT_FIELDS) | dict.fromkeys(JOINED_TEXT_FIELDS, "")
        self.seen = set()        # first-match fields whose element was found
        self.open = Counter()    # open elements inside the review, by role

    def roles(self, tag, classes, attrs) -> list[str]:
        """Notes an element inside the review; returns the roles it has while it is open."""
        roles = []
        if PROFILE_CLASS in classes and "profile_href" not in self.seen:
            self.seen.add("profile_href")
            if "href" in attrs:
                self.fields["profile_href"] = attrs["href"]
            else:
                roles.append("profile_link")
        elif "href" in attrs and self.open["profile_link"] and self.fields["profile_href"] is None:
            self.fields["profile_href"] = attrs["href"]
        for field, rule in FIRST_TEXT_FIELDS.items():
            if field not in self.seen and _matches(rule, tag, classes, attrs):
                self.seen.add(field)
                self.fields[field] = ""
                roles.append(field)
        roles += [field for field, rule in JOINED_TEXT_FIELDS.items() if _matches(rule, tag, classes, attrs)]
        if RATING_CLASS in classes and "rating_text" not in self.seen:
            self.seen.add("rating_text")
            roles.append("rating_text")
        self.open.update(roles)
        return roles

    def add_text(self, data):
        for field in (*FIRST_TEXT_FIELDS, *JOINED_TEXT_FIELDS):
            if self.open[field]:
                self.fields[field] += data
        if self.open["rating_text"] and self.fields["rating_text"] is None:
            self.fields["rating_text"] = data


class _ReviewListParser(HTMLParser):
    """Reviews can lie inside one another, so an element can play a part in several of them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []          # open elements: (tag, is the list, is a review, roles in open reviews)
        self.list_depth = 0      # open elements that are the review list
        self.open_reviews = []   # outermost first
        self.reviews = []        # in document order

    def _close(self, element):
        _, is_list, is_review, roles = element
        self.list_depth -= is_list
        if is_review:
            self.open_reviews.pop()
        for review, names in roles:
            review.open.subtract(names)

    def handle_starttag(self, tag, attrs, empty=False):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        classes = set(attrs.get("class", "").split())
        roles = [(review, names) for review in self.open_reviews if (names := review.roles(tag, classes, attrs))]
        is_review = self.list_depth > 0 and REVIEW_CLASS in classes
        if is_review:
            self.open_reviews.append(_Review())
            self.reviews.append(self.open_reviews[-1])
        is_list = attrs.get("id") == REVIEW_LIST_ID
        self.list_depth += is_list
        element = (tag, is_list, is_review, roles)
        if empty or tag in VOID_TAGS:
            self._close(element)
        else:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, empty=True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        for review in self.open_reviews:
            review.add_text(data)


def parse_reviews(html: str) -> list[dict]:
    """Raw fields of every review element in the page's review list, in order."""
    parser = _ReviewListParser()
    parser.feed(html)
    parser.close()
    return [review.fields for review in parser.reviews]


def extract_batches(batches):
    """``mapInPandas`` body: (page_id, url, status, html) -> one row per review,
    or one marker row (pos None) for a page without reviews."""
    for pdf in batches:
        out = {"page_id": [], "url": [], "status": [], "pos": []}
        for f in OUTPUT_FIELDS:
            out[f] = []
        for page_id, url, status, html in zip(pdf["page_id"], pdf["url"], pdf["status"],
                                              pdf["html"]):
            found = parse_reviews(html) if isinstance(html, str) else []
            rows = found if found else [None]
            for pos, rec in enumerate(rows, start=1):
                out["page_id"].append(page_id)
                out["url"].append(url)
                out["status"].append(None if pd.isna(status) else int(status))
                out["pos"].append(pos if rec is not None else None)
                for f in OUTPUT_FIELDS:
                    out[f].append(rec.get(f) if rec is not None else None)
        frame = pd.DataFrame(out)
        frame["pos"] = frame["pos"].astype("Int32")
        frame["status"] = frame["status"].astype("Int32")
        yield frame

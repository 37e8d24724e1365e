"""Fuzzed review markup: the HTML walk agrees with the tree-based extractor."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.operators.html_reviews import parse_reviews
from tests import html_tree

# Text pieces made up for the test: plain words, entities, line breaks,
# non-ASCII and white space that the walk must keep as it is.
pieces = st.sampled_from(["Works", " fine ", "caf&eacute;", "&amp;", "&lt;3", "<br>", "<br/>",
                          "\n", "\t", "Ünïcödé", "on", "Reviewed in Lebanon on ", "1,234",
                          "<b>bold</b>", "<span>in</span>", "  "])
texts = st.lists(pieces, max_size=5).map("".join)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


@st.composite
def review(draw):
    parts = [f'<div class="{draw(st.sampled_from(["review", "card review", "a-section review x"]))}">']
    if (href := draw(maybe(st.sampled_from(["/gp/profile/A1", "/gp/profile/amzn1.account.B/ref=x",
                                             "/elsewhere"])))) is not None:
        name = draw(texts)
        if draw(st.booleans()):
            parts.append(f'<a class="a-profile" href="{href}"><span class="a-profile-name">{name}</span></a>')
        else:
            parts.append(f'<div class="a-profile"><a href="{href}">x</a>'
                         f'<span class="a-profile-name">{name}</span></div>')
    if (rating := draw(maybe(st.sampled_from(["4.0 out of 5 stars", "1.0 out of 5 stars"])))):
        parts.append(f'<i class="review-rating">{draw(st.sampled_from(["", " ", chr(10)]))}'
                     f'<span>{rating}</span></i>')
    if draw(st.booleans()):
        parts.append(f'<a class="review-title">{draw(texts)}</a>')
    if (date := draw(maybe(texts))) is not None:
        parts.append(f'<span class="review-date">{date}</span>')
    if draw(st.booleans()):
        parts.append(f'<span data-hook="avp-badge">{draw(st.sampled_from(["Verified Purchase", "Vine"]))}</span>')
    if draw(st.booleans()):
        parts.append(f'<span class="review-text-content"><span>{draw(texts)}</span>{draw(texts)}</span>')
    if (vote := draw(maybe(st.sampled_from(["One person found this helpful", "12 people found this helpful"])))):
        parts.append(f'<span class="cr-vote-text">{vote}</span>')
    parts.append('<div class="review-title-extra review-titles">not a title</div></div>')
    return "".join(parts)


@st.composite
def page(draw):
    inside = "".join(draw(st.lists(review(), max_size=4)))
    outside = "".join(draw(st.lists(review(), max_size=1)))
    if draw(st.booleans()):
        return f"<html><body>{outside}<div id='cm_cr-review_list' class='x'>{inside}</div>{outside}</body></html>"
    return f"<html><body>{outside}<div class='list'>{inside}</div></body></html>"


@settings(max_examples=300, deadline=None)
@given(markup=page())
def test_walk_agrees_with_tree(markup):
    assert parse_reviews(markup) == html_tree.reviews(markup)

"""Allow and block rules for URLs, indexed by their rarest literal word.

A rule is a pattern with wildcards.  Every URL that matches it must contain the
pattern's whole words, so a rule is filed under the one of them that the fewest
URLs contain.  A URL fetches the rules filed under its own words and runs the
regular expressions of these alone.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile("[A-Za-z0-9]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class UrlRule(NamedTuple):
    """A verdict for the URLs that match ``pattern``.

    A pattern is tried on the host and all that follows it up to ``#``, the
    host in lower case.  ``*`` stands for any run of characters, ``^`` for a
    character that is neither letter nor digit or for either end, and ``||``
    in front for the start of the host or of one of its parent domains.
    """

    pattern: str
    verdict: str
    priority: int = 0

    def expression(self) -> str:
        anchored = self.pattern.startswith("||")
        parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
        body = "".join(parts.get(c) or re.escape(c) for c in self.pattern[2 * anchored:])
        return (r"^(?:[^/?#]*\.)?" if anchored else "") + body

    def words(self) -> set[str]:
        """Lower-case words that every matching URL contains as whole words."""
        anchored = self.pattern.startswith("||")
        body = self.pattern[2 * anchored:]
        whole = set()
        for found in WORD.finditer(body):
            opened = anchored if found.start() == 0 else body[found.start() - 1] != "*"
            closed = found.end() < len(body) and body[found.end()] != "*"
            if opened and closed:
                whole.add(found[0].lower())
        return whole


#: Pages that carry no text worth keeping: gambling, drug sales, adult sites, advertising, link farms, account pages.
UNWANTED = [UrlRule(f"^{word}^", "block") for word in (
    "casino", "poker", "bets", "betting", "jackpot", "pills", "viagra", "pharmacy", "adult", "porn", "xxx",
    "ads", "adserver", "doubleclick", "spam", "login", "signin", "signup", "cart", "checkout")]
#: Which sites to take, by host and path.
SITES = [UrlRule("||com/", "allow", 1), UrlRule("||example.com/en/", "block", 1),
         UrlRule("||www.example.com/en/", "allow", 1), UrlRule("||net/es/", "block", 1), UrlRule("||net/fr/", "block", 1)]


def split_url(url: str | None) -> tuple[str, str, str]:
    """(host, path, query with its ``?``); all empty without ``://``."""
    rest = (url or "").partition("://")[2].partition("#")[0]
    host = re.match("[^/?]*", rest)[0]
    path, mark, query = rest[len(host):].partition("?")
    return host.translate(_LOWER), path, mark + query


def url_words(address: str) -> set[str]:
    return {w.lower() for w in WORD.findall(address)}


def word_counts(pages: DataFrame, words: set[str], url: str = "url") -> dict[str, int]:
    """In how many rows' URLs each of ``words`` stands."""
    def count(batches: Iterable[pa.RecordBatch]):
        seen = Counter()
        for batch in batches:
            for address in batch.column(0).to_pylist():
                seen.update(words & url_words("".join(split_url(address))))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    counts = pages.select(F.col(url)).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n"))
    return {word: 0 for word in words} | dict(map(tuple, counts.collect()))


def rule_index(rules: list[UrlRule], counts: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """Rules by their rarest word; those without a whole word stand under None."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=None)].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule], row_id: str = "page_id", url: str = "url") -> DataFrame:
    """The rule that decides on each row's URL.

    Returns ``row_id`` under its own name, ``host``, ``path``, ``pattern`` and
    ``verdict``, a row for each input row.  Of several matching rules the one
    of highest priority decides, then the longest pattern, then ``allow``.  A URL that no rule matches is
    allowed with a null pattern; so is a null URL and one without ``://``,
    which have an empty host and path.  Repeated rows and null ids are judged
    one by one; other columns take no part.

    The rules are the caller's list and travel with the tasks.
    """
    index = rule_index(rules, word_counts(pages, set().union(*[r.words() for r in rules]), url))

    def judge(batches: Iterable[pa.RecordBatch]):
        compiled = {word: [(re.compile(r.expression(), re.DOTALL), r) for r in own] for word, own in index.items()}
        for batch in batches:
            out = []
            for address in batch.column(1).to_pylist():
                host, path, query = split_url(address)
                subject = host + path + query
                candidates = [c for word in (None, *url_words(subject)) for c in compiled.get(word, ())]
                fitting = [r for expression, r in candidates if host and expression.search(subject)]
                best = min(fitting, key=lambda r: (-r.priority, -len(r.pattern), r.verdict, r.pattern), default=None)
                out.append((host, path, best and best.pattern, best.verdict if best else "allow"))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.string()) for c in columns]],
                                             names=[row_id, "host", "path", "pattern", "verdict"])

    id_type = pages.schema[row_id].dataType.simpleString()
    return pages.select(row_id, url).mapInArrow(
        judge, f"`{row_id}` {id_type}, host string, path string, pattern string, verdict string")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of each row of ``pages``: by site, or else by unwanted words.

    ``rule`` names the site rule that decides, without its leading bars.
    """
    judged = judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), SITES + UNWANTED)
    by_site = F.col("pattern").isin([r.pattern for r in SITES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.ltrim("pattern", F.lit("|"))).alias("rule"),
                         "verdict", F.when(~by_site, F.col("pattern")).alias("pattern"))

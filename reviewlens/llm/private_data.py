"""Personal data by fixed patterns and by bootstrapped contexts.

Email addresses, IP addresses, card numbers and phone numbers that fixed
patterns find are the seeds.  The words around a seed are lexical patterns: two
words before it, or one on each side.  Patterns and the numbers in them form a
graph, which is scored in rounds: a pattern is as sure as the share of its
numbers that are known to be of one kind.  The others in a sure pattern, if they
have the shape of that kind, are then known as well and can make further
patterns sure.  Numbers that only look like cards speak against a pattern.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import keep

ROUNDS = 3
SURE, LEAST_SEEDS = 0.8, 5
KINDS = ("email", "ip", "card", "phone")
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _spans(kind: str, text: Column, pattern: str, good=lambda hit: F.lit(True)) -> Column:
    """All matches of a pattern with their places, in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(between.alias("gap"), found.alias("hit"))
    start = lambda acc, x: acc["at"] + F.length(x["gap"])
    walked = F.aggregate(
        F.filter(pieces, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("out")),
        lambda acc, x: F.struct(
            (start(acc, x) + F.length(x["hit"])).cast("bigint").alias("at"),
            F.when(good(x["hit"]), F.concat(acc["out"], F.array(F.struct(
                F.lit(kind).alias("kind"), start(acc, x).cast("bigint").alias("start"),
                (start(acc, x) + F.length(x["hit"])).cast("bigint").alias("end"), x["hit"].alias("value")))).cast(_SPAN))
            .otherwise(acc["out"]).alias("out")))
    return walked["out"]


def _only_if(has: Column, spans: Column) -> Column:
    """Saves the search in texts that lack a character every match has."""
    return F.when(has, spans).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + F.when(
        i % 2 == 1, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        # Twice a digit, its own digits added up.
        (2 * F.substring(digits, i, F.lit(1)).cast("int")) % 10
        + F.floor(F.substring(digits, i, F.lit(1)).cast("int") / 5).cast("int")))
    return total % 10 == 0


def _marked_numbers(text: Column) -> Column:
    """The text with ``_`` for each blank or hyphen between two digits and ``x`` for what is no part of a number.

    Runs of digits then need no nested repetition, which would overflow the
    matcher's stack on very long ones.
    """
    return F.regexp_replace(F.regexp_replace(text, "[^0-9 -]", "x"), "(?<=[0-9])[ -](?=[0-9])", "_")


def _emails(text: Column) -> Column:
    # ``~`` stands for a dot between two characters of a host name.
    plain = F.regexp_replace(F.regexp_replace(text, "[^A-Za-z0-9._%+@-]", " "),
                             r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", "~")
    # A match starts where a word does or where the match before it ended.
    return _only_if(F.contains(text, F.lit("@")), _spans(
        "email", plain, r"(?:\G|(?<![A-Za-z0-9._%+~-]))[A-Za-z0-9._%+~-]++@[A-Za-z0-9-]++~[A-Za-z0-9~-]++"))


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) that the fixed patterns find, by kind and start."""
    small = lambda ip: F.forall(F.split(ip, r"\."), lambda p: p.cast("double") <= 255)
    count = lambda hit: F.length(_digits(hit))
    ips = _spans("ip", text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", small)
    cards = _spans("card", _marked_numbers(text), "[0-9][0-9_]+",
                   lambda hit: F.when(count(hit).between(16, 19), _passes_luhn(hit)).otherwise(False))
    phones = _spans("phone", text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: count(hit).between(8, 15))
    digit = F.rlike(text, F.lit("[0-9]"))
    return F.concat(_emails(text), _only_if(digit, ips), _only_if(digit, cards),
                    _only_if(F.contains(text, F.lit("+")), phones))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _could_be(digits: Column) -> Column:
    """Kinds whose shape a number has that no fixed pattern fits: phones without a plus sign and short card numbers.

    Numbers of 16 digits and more have failed the card check and are none.
    """
    size = F.length(digits)
    short_card = F.when(size.between(13, 15), _passes_luhn(digits)).otherwise(False)
    return F.concat(F.when(size.between(7, 15), F.array(F.lit("phone"))).otherwise(F.array().cast("array<string>")),
                    F.when(short_card, F.array(F.lit("card"))).otherwise(F.array().cast("array<string>")))


def _sure_patterns(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, learned) of the contexts whose numbers are nearly all known to be of one kind.

    ``graph`` has each (pattern, value) once with the kinds that it ``could`` be,
    ``seeds`` each known value once with its ``kind``.
    """
    def sure(known: DataFrame) -> DataFrame:
        share = lambda kind: F.count_if(F.col("kind") == kind)
        enough = lambda kind: (share(kind) >= LEAST_SEEDS) & (share(kind) >= SURE * (F.count(F.lit(1)) + 1))
        return keep(graph.join(known, "value", "left").groupBy("pattern").agg(
            F.when(enough("phone"), "phone").when(enough("card"), "card").alias("learned")).where("learned is not null"), "contexts")

    known = seeds
    patterns = sure(known)
    for _ in range(ROUNDS - 1):
        found = (graph.join(patterns, "pattern").where(F.array_contains("could", F.col("learned")))
                 .join(known, "value", "left_anti").groupBy("value").agg(F.max("learned").alias("kind")))
        known = keep(known.unionByName(found), "contexts")
        patterns = sure(known)
    return patterns


def _free_numbers(text: Column, base: Column) -> Column:
    """Runs of 7 to 19 digits that no base span touches."""
    numbers = _only_if(F.rlike(text, F.lit("[0-9]{3}")), _spans(
        "number", _marked_numbers(text), "[0-9][0-9_]+", lambda hit: F.length(_digits(hit)).between(7, 19)))
    return F.filter(numbers, lambda n: ~F.exists(base, lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"])))


def with_learned(base: Column, added: Column) -> Column:
    """Base spans and learned ones (null: none), by kind and start."""
    every = F.concat(base, F.coalesce(added, F.array().cast(_SPAN)))
    return F.concat(*[F.array_sort(_of_kind(every, kind)) for kind in KINDS])


def _learn(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of (row, doc_id, text) rows by the fixed patterns, and (row, added) spans by learned contexts."""
    near = lambda start, size: F.lower(F.substring(F.col("text"), start.cast("int"), size.cast("int")))

    def patterns(x: Column) -> Column:
        before = near(F.greatest(x["start"] - 79, F.lit(1)), F.least(x["start"], F.lit(80)))
        after = F.regexp_extract(near(x["end"] + 1, F.lit(40)), r"^\s*(\S+)", 1)
        two = F.regexp_replace(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1), r"\s+", " ")
        one = F.regexp_extract(before, r"(?:^|\s)(\S+)\s*$", 1)
        return F.filter(F.array(F.when(two != "", F.concat(two, F.lit(" _"))),
                                F.when((one != "") & (after != ""), F.concat(one, F.lit(" _ "), after))), lambda p: p.isNotNull())

    marked = rows.withColumn("base", base_spans(F.col("text"))).withColumn("free", _free_numbers(F.col("text"), F.col("base")))
    context = lambda x: F.struct(x["start"], x["end"], x["value"], patterns(x).alias("patterns"))
    marked = keep(marked.select("row", "doc_id", "base", F.transform("free", context).alias("free"),
                                F.transform("base", lambda x: F.struct(x["kind"], context(x).alias("at"))).alias("seeds")),
                  "spans")
    numbers = marked.select("row", F.explode("free").alias("x")).select("row", "x.*")
    free = numbers.select("row", "start", "end", "value", F.explode("patterns").alias("pattern"))
    known = marked.select(F.explode("seeds").alias("x")).select("x.kind", "x.at.patterns", "x.at.value")
    # Emails have few digits of their own, so they keep their text.
    plain = F.when(F.col("kind") == "email", F.col("value")).otherwise(_digits(F.col("value"))).alias("value")
    seeds = keep(known.select(plain, "kind").groupBy("value").agg(F.max("kind").alias("kind")), "contexts")
    mentions = known.select(F.explode("patterns").alias("pattern"), plain).unionAll(free.select("pattern", _digits(F.col("value"))))
    graph = keep(mentions.distinct().withColumn("could", F.when(
        F.col("value").rlike("^[0-9]{7,15}$"), _could_be(F.col("value"))).otherwise(F.array().cast("array<string>"))), "contexts")
    added = (free.join(_sure_patterns(graph, seeds), "pattern")
             .where(F.array_contains(_could_be(_digits(F.col("value"))), F.col("learned")))
             .groupBy("row", "start", "end", "value").agg(F.max("learned").alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("added")))
    return marked, added


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` (spans of the fixed patterns) and ``found``
    (those and the ones that learned contexts add), each an array of kind,
    start, end and value, in code points with the end left out, sorted by kind
    (email, ip, card, phone) and start.  A null or empty text has none; rows
    with null or repeated ids stand for themselves.  Other columns take no part.
    """
    marked, added = _learn(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return marked.join(added, "row", "left").select("doc_id", "base", with_learned(F.col("base"), F.col("added")).alias("found"))


def mask_private_data(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with placeholders for what :func:`find_private_data` finds; ``row`` names a column of unique numbers."""
    marked, added = _learn(docs.select(F.col(row).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")))
    spans = (marked.join(added, "row", "left").select("row", with_learned(F.col("base"), F.col("added")).alias("spans"))
             .where(F.size("spans") > 0))
    text = F.col("document.text")
    new = F.when(F.col("spans").isNull(), text).otherwise(masked(text, F.col("spans")))
    return (docs.select(F.struct(*docs.columns).alias("document"), F.col(row).alias("row")).join(spans, "row", "left")
            .select(*[new.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]))


def masked(text: Column, spans: Column) -> Column:
    """The text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each span; spans may overlap."""
    in_order = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    walked = F.aggregate(
        in_order, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(F.greatest(acc["at"], x["end"]).alias("at"), F.when(
            x["start"] >= acc["at"], F.concat(acc["out"], F.substring(
                text, (acc["at"] + 1).cast("int"), (x["start"] - acc["at"]).cast("int")),
                F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(acc["out"]).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(walked["out"], F.substring(
        text, (walked["at"] + 1).cast("int"), F.length(text))))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = find_private_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(_of_kind(F.col("base"), kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))

"""Personal data in texts: known forms, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers have known forms. They are the
seeds of a search for others: the word before an identifier is a pattern, and
what follows a pattern that nearly always introduces personal data is personal
data too. Identifiers found so are seeds for further patterns, until there are
no new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.spans import SPAN, apart_from, find_spans, listed, whole_text
from voltlake.llm.storage import stored

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Share of the different words after a pattern that are identifiers, and what
#: that share is at least with 95% confidence.
LEAST_SCORE = 0.9
LEAST_BOUND = 0.7
Z = 1.645
#: A word that follows learnt patterns in a smaller share of its places is an
#: ordinary word, such as "and", not an identifier.
LEAST_SHARE = 0.1
CLOSING = ".,;:!?)]\"'"
#: Added to a pattern that holds only for words with a digit or an at sign: "the"
#: may introduce any word, but few of this form other than personal data.
MARKED = " #"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["found"], "[^0-9]", "")


def known_forms(text: Column) -> Column:
    """Spans of the known kinds; matches that fail their check are dropped."""
    card = F.filter(find_spans(text, CARD, "card", 2), lambda s: F.length(_digits(s)).between(14, 19)
                    & F.call_function("luhn_check", _digits(s)))
    ip = F.filter(find_spans(text, IP, "ip", 1),
                  lambda s: s["found"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
    phone = F.filter(find_spans(text, PHONE, "phone", 3),
                     lambda s: F.length(_digits(s)).between(10, 15))
    return F.concat(find_spans(text, EMAIL, "email", 0), ip, card, phone)


def _patterns(before: Column, word: Column) -> Column:
    """The patterns that a word after ``before`` follows."""
    return F.when(word.rlike("[0-9@]"), F.array(before, F.concat(before, F.lit(MARKED)))).otherwise(F.array(before))


def _words_in_context(text: Column, wanted: Callable[..., Column]) -> Column:
    """``patterns`` (by the word before, in lower case), ``value`` (a hash), ``start``
    and ``end`` of every word for which ``wanted`` is true, given the word before,
    the word, and its two ends."""
    found = "array<struct<patterns:array<string>,value:bigint,start:int,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(found).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        word = F.rtrim(piece, F.lit(" \t\n\v\f\r"))
        bare = F.rtrim(word, F.lit(CLOSING))
        value, start, end = F.xxhash64(bare), state["at"], state["at"] + F.length(bare)
        hit = (state["before"] != "") & (bare != "") & wanted(
            state["before"], bare, start, end)
        item = F.struct(_patterns(state["before"], bare).alias("patterns"), value.alias("value"),
                        start.alias("start"), end.alias("end"))
        return F.struct((state["at"] + F.length(piece)).alias("at"), F.lower(word).alias("before"),
                        F.when(hit, F.array_append(state["found"], item)).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.split(text, r"(?<=\s)(?=\S)"), begin, step, lambda state: state["found"])


def _word_pairs(docs: DataFrame) -> DataFrame:
    """Every ``word`` that has one ``before`` it, in lower case."""
    words = docs.select(F.split("text", r"\s+").alias("w")).where("size(w) > 1")
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("a"), F.slice("w", 2, F.size("w") - 1).alias("b"))).alias("p"))
    return (pairs.select(F.lower("p.a").alias("before"), F.rtrim(F.col("p.b"), F.lit(CLOSING)).alias("word"))
            .where("before <> '' and word <> ''"))


def _after(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern`` and ``value`` of every word that follows one of the patterns."""
    marked = F.col("pattern").endswith(MARKED)
    wanted = patterns.select("pattern", marked.alias("marked"),
                             F.regexp_replace("pattern", f"{MARKED}$", "").alias("before"))
    return (pairs.join(wanted, "before").where(~F.col("marked") | F.col("word").rlike("[0-9@]"))
            .select("pattern", F.xxhash64("word").alias("value")))


def _least_share(hits: Column, n: Column) -> Column:
    """Lower end of Wilson's confidence interval of ``hits / n``."""
    p, z2 = hits / n, Z * Z
    return (p + z2 / (2 * n) - Z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)


def _looked_up(table: DataFrame | None, wanted: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``table`` with what ``find`` gives for the ``wanted`` patterns that it lacks."""
    if table is None:
        return stored(find(wanted))
    new = stored(wanted.join(table.select("pattern").distinct(), "pattern", "left_anti"))
    return table if new.isEmpty() else stored(table.unionByName(find(new)))


class _Followers:
    """The different words after patterns. All texts are searched for a pattern
    once, however many rounds rate it."""

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        self.spread = self.words = None

    def rated(self, seeds: DataFrame) -> DataFrame:
        """The different ``pattern`` and ``value`` of all patterns that introduce
        personal data nearly always, and whether the value is a ``seed``."""
        hits = stored(seeds.groupBy("pattern").agg(F.count(F.lit(1)).alias("hits"))
                      .where(_least_share(F.col("hits"), F.col("hits")) >= LEAST_BOUND))
        # Common words have far too many different followers; a sketch tells without listing them.
        self.spread = _looked_up(self.spread, hits.select("pattern"), lambda new: _after(self.pairs, new)
                                 .groupBy("pattern").agg(F.approx_count_distinct("value").alias("n")))
        few = stored(hits.join(self.spread, "pattern").where(F.col("hits") >= LEAST_SCORE / 2 * F.col("n"))
                     .select("pattern"))
        self.words = _looked_up(self.words, few, lambda new: _after(self.pairs, new).distinct())
        links = stored(self.words.join(few, "pattern")
                       .join(seeds.withColumn("seed", F.lit(True)), ["pattern", "value"], "left"))
        good = (links.groupBy("pattern").agg(F.count("seed").alias("hits"), F.count(F.lit(1)).alias("n"))
                .where((F.col("hits") >= LEAST_SCORE * F.col("n"))
                       & (_least_share(F.col("hits"), F.col("n")) >= LEAST_BOUND)))
        return stored(links.join(good.select("pattern"), "pattern"))


def learn_contexts(docs: DataFrame, known: DataFrame) -> tuple[list[str], list[int]]:
    """The patterns that introduce personal data, and hashes of the ordinary
    words that also follow them.

    ``known`` has the ``pattern`` and ``value`` of identifiers of known forms.
    What the patterns introduce joins them, wherever it stands, and the search
    is repeated until it finds no new pattern.
    """
    known = stored(known.distinct())
    pairs, seeds, patterns, ordinary, seen = _word_pairs(docs), known, [], [], set()
    followers = _Followers(pairs)
    while True:
        rated = followers.rated(seeds)
        good = stored(rated.select("pattern").distinct())
        names = [r["pattern"] for r in good.collect()]
        if seen.issuperset(names):
            return patterns, ordinary
        patterns, seen = names, seen.union(names)
        others = stored(rated.join(known, ["pattern", "value"], "left_anti").select("value").distinct())
        if others.isEmpty():
            return patterns, ordinary
        places = stored(pairs.withColumn("value", F.xxhash64("word")).join(others, "value")
                        .select(F.explode(_patterns(F.col("before"), F.col("word"))).alias("pattern"), "value")
                        .groupBy("pattern", "value").count()
                        .join(good.withColumn("good", F.lit(True)), "pattern", "left"))
        shares = stored(places.groupBy("value").agg(
            (F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)) / F.sum("count")).alias("share")))
        ordinary = [r["value"] for r in shares.where(F.col("share") < LEAST_SHARE).collect()]
        found = places.join(shares.where(F.col("share") >= LEAST_SHARE), "value")
        seeds = stored(known.unionByName(found.select("pattern", "value")).distinct())


def find_personal_data(docs: DataFrame, keep: str = "*") -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs`` as a struct), ``known`` and
    ``discovered`` (arrays of spans) for every row.

    A null text counts as empty and has no spans; an empty table gives an
    empty result. Repeated rows are searched each.
    """
    text = whole_text()
    # No known form matches a text without any digit or at sign.
    forms = known_forms(F.when(text.rlike("[0-9@]"), text).otherwise(""))
    rows = stored(docs.select(F.struct(keep).alias("row"), text.alias("text"), forms.alias("known")))
    seeds = (rows.where(F.size("known") > 0)
             .select(F.explode(_words_in_context(F.col("text"), lambda before, word, start, end: F.exists(
                 "known", lambda k: (start <= k["start"]) & (k["start"] < end)))).alias("c"))
             .select(F.explode("c.patterns").alias("pattern"), "c.value"))
    patterns, ordinary = learn_contexts(rows, seeds)
    discovered = F.array().cast(f"array<{SPAN}>")
    if patterns:
        marked = [p.removesuffix(MARKED) for p in patterns if p.endswith(MARKED)]
        plain = [p for p in patterns if not p.endswith(MARKED)]
        hits = _words_in_context(F.col("text"), lambda before, word, start, end: (
            before.isin(plain) | (before.isin(marked) & word.rlike("[0-9@]"))) & ~F.xxhash64(word).isin(ordinary))
        discovered = apart_from(F.transform(hits, lambda s: F.struct(
            s["start"].alias("start"), F.lit(4).alias("rank"), s["end"].alias("end"),
            F.lit("context").alias("kind"), F.lit("").alias("found"))), F.col("known"))
    return stored(rows.select("row", "known", discovered.alias("discovered")))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"), keep="doc_id")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "row.doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "discovered")).alias("spans"))

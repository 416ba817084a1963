"""Credentials in texts: known forms, and strings that pass as random.

Machine-made keys are random in the alphabet of their encoding. Each long
string of letters and digits is tested for a uniform alphabet (chi-squared),
for runs, also of digits and of letters of either case, and for serial correlation. Strings that fail are ordinary names; at
which level they fail is set for each length by controlling the rate of false
rejections over the whole corpus. What is not rejected counts as a secret.
"""

from __future__ import annotations

import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.spans import apart_from, find_spans, listed, masked, outermost, whole_text
from voltlake.llm.storage import stored

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Long strings with a digit in either base64 alphabet, the usual and the URL-safe
#: one. An equals sign belongs to them only as padding at the end.
LONG_STRINGS = [
    rf"(?<![A-Za-z0-9{marks}])(?=[A-Za-z{marks}]*+[0-9])[A-Za-z0-9{marks}]{{20,}}+"
    rf"(?:={{1,6}}+(?![=A-Za-z0-9{marks}]))?+" for marks in ("+/", "_-")]
#: Symbols of each encoding in their order, and what a string in it looks like.
ENCODINGS = {
    "0123456789abcdef": r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$",
    "0123456789ABCDEF": r"^(?=.*[A-F])(?=.*[0-9])[0-9A-F]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": r"^(?=.*[A-Z])(?=.*[0-9])[0-9A-Z]+$",
    "0123456789abcdefghijklmnopqrstuvwxyz": r"^(?=.*[a-z])(?=.*[0-9])[0-9a-z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/":
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+/]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_":
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9_-]+$",
}
#: Every digit, upper-case and lower-case letter stands for its kind.
KINDS = str.maketrans(string.digits + string.ascii_uppercase + string.ascii_lowercase,
                      "0" * 10 + "A" * 26 + "a" * 26)
FALSE_REJECTIONS = 0.05
LENGTH_STEP, LONGEST_STEP = 16, 8


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def kind_changes(symbols: str) -> tuple[float, float]:
    """How often two neighbours in a random string are of different kinds, and how
    often a symbol differs in kind from both of its neighbours."""
    shares = [n / len(symbols) for n in Counter(symbols.translate(KINDS)).values()]
    return 1 - sum(p * p for p in shares), sum(p * (1 - p) ** 2 for p in shares)


def randomness(found: Column) -> Column:
    """The smallest p-value of the four tests times four, at most 1; null for
    a string in none of the encodings."""
    bare = F.regexp_replace(found, "=+$", "")
    chosen = F.coalesce(*[F.when(bare.rlike(form), F.lit(symbols))
                          for symbols, form in ENCODINGS.items()])
    size = F.length(chosen).cast("double")
    codes = F.transform(F.split(bare, ""),
                        lambda c: F.position(c, chosen).cast("double"))
    kinds = F.translate(bare, "".join(map(chr, KINDS)), "".join(map(chr, KINDS.values())))
    stretches = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")).cast("double")
    once, twice = (F.coalesce(*[F.when(chosen == symbols, F.lit(kind_changes(symbols)[k])) for symbols in ENCODINGS])
                   for k in (0, 1))

    def tests(x: Column) -> Column:
        codes, k = x["codes"], x["size"]
        n = F.size(codes).cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, c: total + F.pow(
            F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0)))
        free = k - 1
        chi = squares * k / n - n
        uniform = _tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = k / 2 + 0.5
        high = F.size(F.filter(codes, lambda c: c > middle)).cast("double")
        low = n - high
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        expected = 1 + 2 * high * low / n
        spread = (expected - 1) * (expected - 2) / (n - 1)
        in_runs = F.when(spread > 0, 2 * _tail(F.abs(runs - expected) / F.sqrt(spread))).otherwise(0.0)
        mean, variance = (k + 1) / 2, (k * k - 1) / 12
        together = F.aggregate(pairs, F.lit(0.0), lambda total, p: total
                               + (p["a"] - mean) * (p["b"] - mean))
        serial = 2 * _tail(F.abs(together / variance) / F.sqrt(n - 1))
        # Names made of words and numbers change less often between letters of
        # either case and digits than random strings do.
        once, twice = x["once"], x["twice"]
        vary = (n - 1) * once * (1 - once) + 2 * (n - 2) * (twice - once * once)
        in_kinds = _tail((1 + (n - 1) * once - x["stretches"] - 0.5) / F.sqrt(vary))
        return F.least(F.lit(1.0), 4 * F.least(uniform, in_runs, serial, in_kinds))

    given = F.array(F.struct(codes.alias("codes"), size.alias("size"), stretches.alias("stretches"),
                             once.alias("once"), twice.alias("twice")))
    return F.when(chosen.isNotNull(), F.transform(given, tests)[0])


def _length_class(start: Column, end: Column) -> Column:
    return F.least(F.floor((end - start) / LENGTH_STEP), F.lit(LONGEST_STEP)).cast("int")


def rejection_levels(tested: DataFrame, rate: float = FALSE_REJECTIONS) -> dict[int, float]:
    """For each class of lengths, the p-value up to which strings are rejected
    as not random, so that about ``rate`` of the rejections are wrong
    (Benjamini-Hochberg on counts per tenth of a power of ten)."""
    tenth = F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30)))), F.lit(300)).cast("int")
    counts = (tested.groupBy(_length_class(F.col("start"), F.col("end")).alias("size"),
                             tenth.alias("tenth")).count().collect())
    levels = {}
    for size in {r["size"] for r in counts}:
        own = sorted((r["tenth"], r["count"]) for r in counts if r["size"] == size)
        total, levels[size] = sum(n for _, n in own), 0.0
        for tenth_, _ in own:
            level = 10 ** (-tenth_ / 10)
            if level <= rate * sum(n for t, n in own if t >= tenth_) / total:
                levels[size] = level
                break
    return levels


def find_secrets(docs: DataFrame, keep: str = "*") -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs`` as a struct), ``known`` and
    ``random`` (arrays of spans) for every row.

    Known forms are an assigned password, secret, token or API key of 8 or
    more characters (``assign``), an access key id of 16 or more (``access``)
    and 32 or more hexadecimal digits (``hex``). Random strings that overlap
    a known form or lie in a longer random string are left out. A null text
    counts as empty and has no spans; an empty table gives an empty result.
    """
    text = whole_text()
    rows = docs.select(F.struct(keep).alias("row"), "text")
    assigned = F.filter(find_spans(text, ASSIGNED, "assign", 0), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGNED, 2)) >= 8)
    known = F.concat(assigned, find_spans(text, ACCESS_KEY, "access", 1),
                     find_spans(text, HEX_KEY, "hex", 2))
    long_strings = F.transform(
        F.array_distinct(F.concat(*[find_spans(text, p, "random", 3) for p in LONG_STRINGS])),
        lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "found")],
                           randomness(s["found"]).alias("p")))
    scanned = stored(rows.select("row", known.alias("known"), long_strings.alias("tested"))
                     .withColumn("tested", F.filter("tested", lambda s: s["p"].isNotNull())))
    levels = rejection_levels(scanned.select(F.explode("tested").alias("t")).select("t.*"))
    levels_by_size = F.array(*[F.lit(levels.get(k, 0.0)) for k in range(LONGEST_STEP + 1)])
    random = F.transform(
        F.filter("tested", lambda s: s["p"] > F.get(levels_by_size, _length_class(s["start"], s["end"]))),
        lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "found")]))
    return scanned.select("row", "known", outermost(apart_from(random, F.col("known"))).alias("random"))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with all secrets masked in ``text``; ``n_chars``, if there is
    one, follows the new text."""
    found = find_secrets(docs)
    text = masked(F.col("row.text"), F.concat("known", "random"), mask)
    kept = found.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        size = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        kept = kept.select(F.col("row").withField("n_chars", F.coalesce(size, "row.n_chars")).alias("row"))
    return kept.select("row.*")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"), keep="doc_id")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "row.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "random")).alias("spans"))

"""Secrets in texts: known shapes, and tokens that pass for random.

Assignments to names like ``password``, cloud access keys and long hexadecimal runs are
found by pattern.  Other long tokens face a battery of randomness tests for the alphabet
they seem to be written in: uniformity (chi-squared, and the rank of letters by how common
they are), runs, and serial correlation.  Tokens that look ordered (names, paths, numbered
words) are left alone.  How much disorder a secret needs follows from the table: in each
band of lengths, ordinary tokens may make up a share of ``RATE`` of those flagged, since
short tokens give the tests little to go by.

Everything is built from column functions, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .cluster import read_table

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: In the order that breaks ties between spans with the same start.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
LEAST_ASSIGNED = 6
#: A token of 20 characters or more.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Digits, then letters from common to rare ones, in either case, then signs.
ALPHABET = "0123456789etaoinsrhldcumfpgwybvkxjqzETAOINSRHLDCUMFPGWYBVKXJQZ+/"
#: Where the groups of characters that are counted begin and end in the alphabet.
GROUPS = (0, 10, 23, 36, 49, 62, 64)
#: Encodings by pattern: the groups' characters that each uses, and the place that halves them.
ENCODINGS = {
    "^([0-9a-f]+|[0-9A-F]+)$": ((10, 4, 2, 0, 0, 0), 8),
    "^([a-z]+|[A-Z]+)$": ((0, 13, 13, 0, 0, 0), 23),
    "^([0-9a-z]+|[0-9A-Z]+)$": ((10, 13, 13, 0, 0, 0), 18),
    "^[A-Za-z]+$": ((0, 13, 13, 13, 13, 0), 36),
    "^[0-9A-Za-z]+$": ((10, 13, 13, 13, 13, 0), 31),
    "": ((10, 13, 13, 13, 13, 2), 32),
}
BANDS = (20, 28, 40, 64, 128)
#: Random tokens are missed at ``LEAST_LIMIT`` where ordinary ones don't call for more.
RATE, LEAST_LIMIT = 0.05, 0.05
#: The step of p-values that ends at one half.
HALF = -3
MASK = "<SECRET>"
_SPAN = "array<struct<start:int,end:int,text:string>>"


def _placed(found: Column, between: Column) -> Column:
    """Matches with their places, from the matches and the texts between them."""
    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["found"].alias("text")))).alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))
    return F.aggregate(pairs, empty, add)["spans"]


def _with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add, for each pattern, a column of its matches with their places."""
    value = F.coalesce(text, F.lit(""))
    df = df.withColumns({f"_{k}_found": F.regexp_extract_all(value, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    df = df.withColumns({f"_{k}_between": F.when(F.size(f"_{k}_found") > 0, F.split(value, p, -1))
                         for k, p in patterns.items()})
    return df.withColumns({f"_{k}": F.when(F.size(f"_{k}_found") > 0, _placed(
        F.col(f"_{k}_found"), F.col(f"_{k}_between"))).otherwise(F.expr(f"cast(array() as {_SPAN})"))
        for k in patterns}).drop(*(f"_{k}_{x}" for k in patterns for x in ("found", "between")))


def _upper_tail(z: Column) -> Column:
    """Normal probability above z, by its logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, 3)))


def _count_between(codes: Column, low: int, end: int) -> Column:
    return F.size(F.filter(codes, lambda c: (c >= low) & (c < end))).cast("double")


def disorder(token: Column) -> Column:
    """How well a token passes for random: the p-value of the test that it does worst in, corrected
    for their number.  Random tokens have any value from 0 to 1 alike, ordered ones small values."""
    encoding = reduce(lambda other, e: F.when(token.rlike(e[0]), F.struct(
        F.array(*(F.lit(float(n)) for n in e[1][0])).alias("sizes"), F.lit(e[1][1]).alias("half"))).otherwise(other),
        list(ENCODINGS.items())[::-1], F.lit(None))
    plain = F.when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    hexadecimal = token.rlike(next(iter(ENCODINGS)))

    def tests(x: Column) -> Column:
        n, sizes, codes = x["n"], x["encoding"]["sizes"], x["codes"]
        total = F.aggregate(sizes, F.lit(0.0), lambda a, s: a + s)
        free = F.size(F.filter(sizes, lambda s: s > 0)) - 1
        counts = [_count_between(codes, low, end) for low, end in zip(GROUPS, GROUPS[1:])]
        chi = reduce(lambda a, b: a + b, [F.when(sizes[k] > 0, c * c * total / (sizes[k] * n)).otherwise(0.0)
                                          for k, c in enumerate(counts)]) - n
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

        # Ranks of random letters have mean 12.5 and deviation 7.5; words use common letters more.
        ranks = F.transform(F.filter(codes, lambda c: (c >= 10) & (c < 62)), lambda c: (c - 10) % 26)
        common = F.when((F.size(ranks) > 0) & ~x["hexadecimal"], (12.5 * F.size(ranks) - F.aggregate(
            ranks, F.lit(0.0), lambda a, r: a + r)) / (7.5 * F.sqrt(F.size(ranks)))).otherwise(-8.0)

        pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, F.lit(2), n - 1), lambda a, b: F.struct(
            a.alias("a"), b.alias("b")))
        half = x["encoding"]["half"]
        high = F.size(F.filter(codes, lambda c: c >= half)).cast("double")
        expected = 1 + 2 * high * (n - high) / n
        variance = (expected - 1) * (expected - 2) / (n - 1)
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= half) != (p["b"] >= half)))
        in_runs = F.when(variance > 0, (runs - expected) / F.sqrt(variance)).otherwise(8.0)

        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        spread = F.aggregate(codes, F.lit(0.0), lambda a, c: a + (c - mean) * (c - mean))
        together = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
        serial = F.when(spread > 0, (together / spread + 1 / n) * F.sqrt(n.cast("double"))).otherwise(8.0)
        worst = F.least(_upper_tail(uniform), _upper_tail(common), 2 * _upper_tail(F.abs(in_runs)),
                        2 * _upper_tail(F.abs(serial)), F.lit(0.9999))
        return -F.expm1(4 * F.log1p(-worst))

    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    one = F.array(F.struct(F.length(token).alias("n"), encoding.alias("encoding"), hexadecimal.alias("hexadecimal"),
                           codes.alias("codes")))
    return F.transform(one, tests)[0]


def _band(length: Column) -> Column:
    return reduce(lambda a, n: a + (length >= n).cast("int"), BANDS, F.lit(-1))


def clearing_limits(documents: DataFrame, text_col: str = "text", rate: float = RATE) -> list[float]:
    """For each band of lengths, the p-value up to which tokens count as ordered.

    Random tokens have p-values over one half as often as below, ordered ones hardly ever, so the
    upper half tells how many random ones there are.  The limit is the least one at which those
    flagged exceed the random ones expected there by no more than ``rate`` of them and two
    standard errors.  P-values are counted in steps of a tenth of a power of ten, so only these
    counts are compared.
    """
    tokens = documents.select(F.explode(F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(TOKEN), F.lit(0))).alias("token"))
    steps = tokens.select(_band(F.length("token")).alias("band"), F.ceil(
        10 * F.log10(disorder(F.col("token")))).alias("step")).groupBy("band", "step").count()
    # Every band has a row at the least limit, with or without tokens there.
    least = steps.sparkSession.range(len(BANDS)).select(F.col("id").alias("band"), F.floor(
        F.lit(10 * log10(LEAST_LIMIT))).alias("step"), F.lit(0).cast("long").alias("count"))
    above = Window.partitionBy("band").orderBy(F.desc("step"))
    half = F.sum(F.when(F.col("step") > HALF, F.col("count")).otherwise(0)).over(Window.partitionBy("band"))
    flagged = F.sum("count").over(above) - F.col("count")
    limit = F.pow(F.lit(10.0), F.col("step") / 10)
    counts = steps.unionByName(least).groupBy("band", "step").agg(F.sum("count").alias("count")).select(
        "band", "step", limit.alias("limit"), flagged.alias("flagged"), (half / (1 - 10 ** (HALF / 10))).alias("random"))
    enough = counts.where((F.col("step") >= F.floor(F.lit(10 * log10(LEAST_LIMIT)))) & (
        F.col("flagged") * (1 - rate) <= F.col("random") * (1 - F.col("limit")) + 2 * F.sqrt("flagged")))
    found = {r.band: r.limit for r in enough.groupBy("band").agg(F.min("limit").alias("limit")).collect()}
    return [found.get(b, 1.0) for b in range(len(BANDS))]


def scan(documents: DataFrame, limits: list[float], text_col: str = "text") -> DataFrame:
    """Add column secrets: spans (start, end, kind) by start, in characters, end exclusive.

    Spans of known shapes come first in ties and may overlap each other; a random token is
    added only where no known shape touches it.  Null and empty texts have no spans.
    """
    df = _with_matches(documents, text_col, {**KINDS, "random": TOKEN})
    long_enough = F.filter("_assign", lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= LEAST_ASSIGNED)

    def named(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(order).alias("order")))

    known = F.concat(named(long_enough, 0), named(F.col("_access"), 1), named(F.col("_hex"), 2))
    allowed = F.array(*map(F.lit, limits))
    df = df.withColumn("_known", known)
    added = F.filter("_random", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (
        s["start"] < k["end"])) & (disorder(s["text"]) > F.element_at(allowed, _band(F.length(s["text"])) + 1)))
    ordered = F.array_sort(F.transform(F.concat("_known", named(added, 3)), lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    return df.withColumn("secrets", F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["order"]].alias("kind")))).drop(
        "_known", "_random", *(f"_{k}" for k in KINDS))


def mask(text: Column, secrets: Column) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``MASK``."""
    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        piece = F.concat(F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(
            state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"))

    done = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias(
        "parts")), add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of known shapes, a digest of their places, and all places."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = scan(documents, clearing_limits(documents)).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))

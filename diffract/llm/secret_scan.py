"""Secrets in texts: known forms by pattern, unknown ones because their characters look random.

A generated key uses its alphabet evenly and without order.  For a truly
random token the p-value of each randomness test is uniform between 0 and 1,
while ordinary words, names and numbers pile up near 0.  Among tokens of one
encoding and length, those with p-values above one half therefore tell how
many are random, and with that how many false ones a cut-off lets in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.llm.spans import find_spans, joined_spans, let
from diffract.sources.sinks import fresh_folder, write_and_read

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+",
}
KNOWN = ("assign", "access", "hex")
#: Alphabets a token is tried against, narrowest first, each in three groups of characters.
#: In the languages of texts, the letters of one group are far more frequent than a random key's.
ALPHABETS = {
    "hex": ("01234", "56789", "abcdef"),
    "hex_upper": ("01234", "56789", "ABCDEF"),
    "base36": ("0123456789", "AEINORST", "BCDFGHJKLMPQUVWXYZ"),
    "base36_lower": ("0123456789", "aeinorst", "bcdfghjklmpquvwxyz"),
    "base64": ("0123456789+/_=-ABCDEFGHIJKLMNOPQRSTUVWXYZ", "aeinorst", "bcdfghjklmpquvwxyz"),
}
#: Largest share of ordinary tokens among those reported, for each encoding and length, as far as the cut-offs allow.
FALSE_SHARE = 0.1
#: p-values are told apart in so many steps, and cut-offs lie within these: a random token is lost with at most that probability.
STEPS, FIRST_CUT, LAST_CUT = 200, 4, 14


def _two_sided(z: Column) -> Column:
    """Two-sided p-value of a standard normal value, by a logistic approximation within 0.0002."""
    return let(F.abs(z), lambda z: F.least(F.lit(1.0), 2 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))))


def randomness(token: Column, encoding: str) -> Column:
    """Combined p-value that a token's characters are drawn evenly and independently.

    Uniformity is a chi-squared test over the alphabet's three groups, order
    a runs test about the middle of the alphabet and a test of the serial
    correlation of neighbours.  Fisher's method combines the three.  Values
    that a formula uses more than once are named with ``let``: written out in
    each place, the expression grows until planning it takes most of a
    driver's memory.
    """
    groups = ALPHABETS[encoding]
    alphabet, n = "".join(groups), F.length(token).cast("double")
    middle = (len(alphabet) - 1) / 2
    places = F.transform(
        F.sequence(F.lit(1), F.length(token)), lambda i: F.instr(F.lit(alphabet), F.substring(token, i, F.lit(1))) - 1.0
    )

    def share(group: str) -> Column:
        expected = n * len(group) / len(alphabet)
        there = F.length(token) - F.length(F.translate(token, group, ""))
        return F.pow(there - expected, 2) / expected

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def order(at: Column, pairs: Column) -> Column:
        def by_runs(high: Column) -> Column:
            runs = 1 + F.size(F.filter(pairs, lambda p: (p["x"] > middle) != (p["y"] > middle)))
            return let(2 * high * (n - high) / n + 1, lambda mean: F.log(_two_sided(
                (runs - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
            )))

        def by_neighbours(average: Column) -> Column:
            around = F.greatest(total(F.transform(at, lambda x: F.pow(x - average, 2))), F.lit(1e-9))
            serial = total(F.transform(pairs, lambda p: (p["x"] - average) * (p["y"] - average))) / around
            return F.log(_two_sided((serial + 1 / n) * F.sqrt(n)))

        high = F.size(F.filter(at, lambda x: x > middle)).cast("double")
        return let(high, by_runs) + let(total(at) / n, by_neighbours)

    def paired(at: Column) -> Column:
        following = F.slice(at, F.lit(2), F.size(at) - 1)
        return F.arrays_zip(F.slice(at, F.lit(1), F.size(at) - 1).alias("x"), following.alias("y"))

    uniform = -sum(map(share, groups)) / 2
    half = -(uniform + let(places, lambda at: let(paired(at), lambda pairs: order(at, pairs))))
    return let(half, lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _encoding(token: Column) -> Column:
    """The narrowest alphabet that holds all of a token's characters."""
    found = F.lit("base64")
    for name in reversed(list(ALPHABETS)[:-1]):
        found = F.when(F.translate(token, "".join(ALPHABETS[name]), "") == "", name).otherwise(found)
    return found


def random_tokens(tokens: DataFrame) -> DataFrame:
    """Those of the distinct ``tokens(match)`` that are random, with few ordinary ones.

    A token is reported unless the tests clearly reject randomness.  How
    clearly depends on its encoding and power of two of its length: the
    cut-off is the lowest p-value above which the estimated share of ordinary
    tokens is at most ``FALSE_SHARE``, but never so high that other tokens of
    its class could hide a random one.  Only counts for these few classes
    leave the tasks.
    """
    tokens = tokens.select("match").distinct().withColumn("encoding", _encoding(F.col("match")))
    p = F.lit(None).cast("double")
    for name in ALPHABETS:
        p = F.when(F.col("encoding") == name, randomness(F.col("match"), name)).otherwise(p)
    tokens = tokens.select(
        "match", "encoding", F.log2(F.length("match")).cast("int").alias("scale"),
        F.least(F.floor(p * STEPS), F.lit(STEPS - 1)).cast("int").alias("step"),
    )
    counts = tokens.groupBy("encoding", "scale", "step").agg(F.count("*").alias("n"))
    kind = Window.partitionBy("encoding", "scale")
    above = F.sum("n").over(kind.orderBy(F.desc("step")))
    random = 2 * F.sum(F.when(F.col("step") >= STEPS // 2, F.col("n")).otherwise(0)).over(kind)
    ordinary = F.col("above") - F.col("random") * (1 - F.col("step") / STEPS)
    cuts = counts.select("encoding", "scale", "step", above.alias("above"), random.alias("random"))
    clean = (F.col("step") >= FIRST_CUT) & (ordinary <= FALSE_SHARE * F.col("above"))
    cuts = cuts.groupBy("encoding", "scale").agg(F.min(F.when(clean, F.col("step"))).alias("clean"))
    cuts = cuts.select("encoding", "scale", F.least(F.coalesce("clean", F.lit(LAST_CUT)), F.lit(LAST_CUT)).alias("cut"))
    return tokens.join(F.broadcast(cuts), ["encoding", "scale"]).where("step >= cut").select("match")


def secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in ``docs(doc_id, text)``: ``doc_id, kind, start, end, match``.

    Kinds are ``assign`` (a value given to a name such as password),
    ``access`` (an access key), ``hex`` (a long hexadecimal number) and
    ``random`` (any other token that looks generated).  Positions count code
    points from 0.  A document without secrets has one row with NULLs.
    ``doc_id`` must be unique; a NULL text is empty; other columns are
    ignored.
    """
    folder = fresh_folder(docs.sparkSession, "secrets")
    spans = write_and_read(find_spans(docs, PATTERNS).drop("before", "after"), f"{folder}/spans")
    value = F.regexp_extract("match", PATTERNS["assign"], 2)
    found = random_tokens(spans.where("kind = 'random'")).withColumn("is_random", F.lit(True))
    # Only proposed tokens are looked up; rows without one would all have the same key.
    proposed = F.col("kind").eqNullSafe("random")
    spans = spans.where(~proposed).unionByName(spans.where(proposed).join(found, "match", "left"), allowMissingColumns=True)
    holds = F.when(F.col("kind") == "assign", F.length(value) >= 8).when(
        F.col("kind") == "random", F.coalesce("is_random", F.lit(False))
    ).otherwise(F.col("kind").isNotNull())
    return spans.select("doc_id", *(F.when(holds, F.col(c)).alias(c) for c in ("kind", "start", "end", "match")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans.

    A random token that overlaps a known form is not listed again.
    """
    found = secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("kind", order.alias("nth"), "start", "end")
    found = found.groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KNOWN),
        F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
    )
    known = F.filter("spans", lambda x: x["kind"] != "random")
    found = found.withColumn("known", known)
    apart = F.filter("spans", lambda x: (x["kind"] != "random") | ~F.exists(
        "known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])
    ))
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in KNOWN),
        F.sha2(joined_spans(F.col("known"), "start", "nth"), 256).alias("base_sha256"),
        joined_spans(apart, "start", "nth").alias("spans"),
    )

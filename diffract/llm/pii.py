"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is an expression on the row that holds the text, so nothing but
the spans found is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.spans import find_spans, joined_spans, let, with_matches

#: Characters of an account number by country code, also for countries that use the format without being registered.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

#: What proposes a span of each kind.  Possessive quantifiers keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9A-Za-z+.-])\(?0[0-9]{1,4}\)?[ /-]?[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9A-Za-z-]|[A-Za-z0-9._%+-]*+@)",
}
#: Kinds reported whenever their check holds; the others also need a fitting word nearby.
CERTAIN = ("email", "ip", "card", "phone")
#: Score of a confirmed span by kind, and what a context word within 48 characters adds.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "local_phone": 0.3}
CONTEXT_BONUS = 0.2
THRESHOLD = 0.5
CONTEXT_WORDS = {
    "email": r"(?i)\b(e-?mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(ip|address|server|host|login|adresse)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|payment|karte|tarjeta|carte)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|cuenta|compte)\b",
    # A word in brackets is what redaction leaves of another number.
    "local_phone": r"(?i)(?<!\[)\b(phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count as 10 to 35, the first four come last."""
    def add(rest: Column, i: Column) -> Column:
        at = F.ascii(F.substring(code, (i + 4) % F.length(code) + 1, F.lit(1)))
        return F.when(at >= 65, (rest * 100 + at - 55) % 97).otherwise((rest * 10 + at - 48) % 97)

    return F.aggregate(F.sequence(F.lit(0), F.length(code) - 1), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed span passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.substring(part, -3, 3).cast("int") <= 255
        )
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return let(F.replace(match, F.lit(" ")), mod97)
    return F.length(digits).between(9, 12)


def score(kind: str, match: Column, before: Column, after: Column) -> Column:
    """0 for a span that fails its check, else its kind's score, raised by a fitting word nearby."""
    near = before.rlike(CONTEXT_WORDS[kind]) | after.rlike(CONTEXT_WORDS[kind])
    raised = F.when(near, F.lit(BASE_SCORE[kind] + CONTEXT_BONUS)).otherwise(F.lit(BASE_SCORE[kind]))
    return F.when(confirmed(kind, match), raised).otherwise(F.lit(0.0))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs(doc_id, text)``: ``doc_id, kind, start, end, match, score``.

    Positions count code points from 0.  A document without any has one row
    with NULLs.  Spans of different kinds may overlap.  ``doc_id`` must be
    unique; a NULL text is empty; other columns are ignored.
    """
    spans = find_spans(docs, PATTERNS)
    scored = F.lit(None).cast("double")
    for kind in PATTERNS:
        scored = F.when(F.col("kind") == kind, score(kind, F.col("match"), F.col("before"), F.col("after"))).otherwise(scored)
    spans = spans.withColumn("score", scored)
    passed = F.col("score") >= THRESHOLD
    return spans.select("doc_id", *(F.when(passed, F.col(c)).alias(c) for c in ("kind", "start", "end", "match", "score")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    These are the spans of :func:`personal_data`; of spans that overlap, one
    is replaced first and the other where it is still found.  A NULL text
    stays NULL and all other columns stay as they are.
    """
    def masked(kind: str) -> Column:
        def piece(x: Column) -> Column:
            found = score(kind, x["m"], x["before"], x["after"]) >= THRESHOLD
            return F.concat(x["g"], F.when(found, F.lit(f"[{kind}]")).otherwise(x["m"]))

        return F.concat(F.array_join(F.transform("_found", piece), ""), F.element_at("_found", -1)["n"])

    columns = docs.columns
    # Local numbers need a fitting word nearby, which may be part of an address, so addresses come last.
    for kind in sorted(PATTERNS, key=lambda kind: kind == "email"):
        docs = with_matches(docs, "text", PATTERNS[kind], "_found")
        docs = docs.withColumn("text", F.when(F.size("_found") > 0, masked(kind)).otherwise(F.col("text"))).select(*columns)
    return docs


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the four certain kinds, a digest of their spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("kind", order.alias("nth"), "start", "end")
    found = found.groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in CERTAIN),
        F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
    )
    base = F.filter("spans", lambda x: x["nth"] <= len(CERTAIN))
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in CERTAIN),
        F.sha2(joined_spans(base, "nth", "start"), 256).alias("base_sha256"),
        joined_spans(F.col("spans"), "nth", "start").alias("spans"),
    )

"""Find personal data in whole texts with Spark's own functions.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, mod-97 for bank accounts, ranges for addresses and phone numbers), and
words nearby adjust a span's score. All of it runs in the JVM, row by row,
without a shuffle.

Texts: NULL and empty texts have no spans. Texts of any length are searched
whole; the patterns never try the same characters twice, so a long run without
spaces costs no more than prose. Rows are independent, so repeated rows and ties
need no rule; spans of different kinds may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table

# Characters that follow the check digits of an account number -> the countries where it has so many.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length}}}" for length, countries in IBAN_LENGTHS.items()
)

# Kind -> what a text must hold to be searched, the pattern, the words that make a span likelier.
# A match starts where the one before ended (\G) or at the start of a run, which finds the same
# spans as trying every character. An account number is looked ahead for, and only its first four
# characters are passed over, so that what just looks like one does not hide one that starts inside.
PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write|reach",
    ),
    "ip": (
        ".",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|address|server|host",
    ),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|master|credit|payment"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax"),
    "iban": ("", rf"(?<![A-Za-z0-9])(?=({_IBAN})(?![A-Za-z0-9]))[A-Z0-9]{{4}}", "iban|account|bank|transfer"),
}
BASE_KINDS = ("email", "ip", "card", "phone")

# How sure a confirmed span is by itself: patterns alone, range checks, checksums.
CONFIDENCE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_BONUS = 0.1
CONTEXT_CHARS = 40

_SPAN = "array<struct<start:int,end:int,found:string,near:string>>"


def _matches(text: str, pattern: str, ahead: int | None = None) -> Column:
    """Every match with its place in code points and the text around it.

    The pieces between the matches give the places: each match starts after all
    pieces and matches before it. With ``ahead``, the pattern passes over so many
    characters, and its first group is what it found there.
    """
    group, passed = (0, "length(m.found)") if ahead is None else (1, str(ahead))
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(
        f"""aggregate(
            transform(regexp_extract_all({text}, '{literal}', {group}), (m, i) -> struct(m AS found, i AS i)),
            struct(0 AS at, cast(array() AS {_SPAN}) AS spans, split({text}, '{literal}', -1) AS between),
            (a, m) -> struct(
                a.at + length(a.between[m.i]) + {passed} AS at,
                concat(a.spans, array(struct(
                    a.at + length(a.between[m.i]) AS start,
                    a.at + length(a.between[m.i]) + length(m.found) AS end,
                    m.found AS found,
                    concat(right(a.between[m.i], {CONTEXT_CHARS}), ' ',
                           substring(a.between[m.i + 1], length(m.found) - {passed} + 1, {CONTEXT_CHARS})) AS near))) AS spans,
                a.between AS between),
            a -> a.spans)"""
    )


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_part(part: Column) -> Column:
    value = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(999)) <= 255)


def _mod_97(found: Column) -> Column:
    """True when an account number, country and check digits last, leaves 1 modulo 97."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    # Letters count as 10 to 35, two digits each.
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda a, c: F.when(c == "", a)
        .when(c <= "9", (a * 10 + F.ascii(c) - 48) % 97)
        .otherwise((a * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, "[.]"), _small_part)
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return _mod_97(found)
    return F.lit(True)


def _spans_of(kind: str, text: str) -> Column:
    needed, pattern, words = PATTERNS[kind]
    worth_it = F.contains(F.col(text), F.lit(needed)) if needed else F.lit(True)
    if kind != "email":
        worth_it = worth_it & F.col(text).rlike("[0-9]")
    found = F.when(worth_it, _matches(text, pattern, 4 if kind == "iban" else None)).otherwise(F.array().cast(_SPAN))
    return F.transform(
        F.filter(found, lambda s: _confirmed(kind, s["found"])),
        lambda s: F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.round(
                CONFIDENCE[kind] + F.when(s["near"].rlike(f"(?i){words}"), CONTEXT_BONUS).otherwise(0.0), 2
            ).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with its spans in ``out``: kind, start, end (exclusive, in code points) and score.

    Spans are ordered by kind as listed in ``PATTERNS``, then by start.
    """
    text = "searched_text"
    while text in docs.columns:
        text += "_"
    searched = docs.withColumn(text, F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return searched.withColumn(out, F.concat(*(_spans_of(kind, text) for kind in PATTERNS))).drop(text)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the basic ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    basic = _of_kinds(spans, *BASE_KINDS)
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_listed(basic), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )

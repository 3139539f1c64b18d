"""Find licence texts and notices by the digest of their canonical form.

A text is brought to canonical form: lower case, copyright lines gone, one
spelling of words and parties that vary, punctuation as spaces. The digests of the
whole text, of each line and of each paragraph with its line breaks joined are then
hash-joined to those of known licences, so a match means that the text is the
licence or a paragraph of it, not that it resembles it. Known are the complete texts
in ``license_texts`` and the notices below, a short list that Spark copies to every
task; documents are not shuffled, only their matches are.

A paragraph stands for its licence if it is long enough and no other known licence
has it. So a licence inside a longer document is found however its lines are wrapped.

Texts: NULL and empty texts, and lines without a letter or digit, match nothing.
Texts of any length are read whole. Rows that repeat an id count as one document.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table

# Words that a paragraph must have to stand for its licence; headings are shorter.
PARAGRAPH_WORDS = 12

# Licence identifier -> notices that grant it, besides its complete text.
KNOWN_LICENSES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\").",
        "This project is licensed under the Apache License, Version 2.0.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
}

# Spellings that count as the same word, as patterns over lower-case text.
SPELLINGS = {
    r"licenc": "licens",
    r"non-commercial": "noncommercial",
    r"sub-licens": "sublicens",
    r"http:": "https:",
    r"\bver(?:sion|\.)? ?(?=[0-9])": "version ",
}
# Parties that a licence names, as patterns over words and spaces.
PARTIES = {
    r"neither\sthe\snames?\sof\s[\p{L}\p{N}\s]{1,200}?\snor\s": "neither the name of the copyright holder nor ",
    r"is\sprovided\sby\s[\p{L}\p{N}\s]{1,200}?\sas\sis\s": "is provided by the copyright holders as is ",
    r"in\sno\sevent\sshall\s[\p{L}\p{N}\s]{1,200}?\sbe\sliable": "in no event shall the copyright holders be liable",
}
# A line that names who holds the copyright, not one of a sentence about copyright.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)(?=[^\p{L}\n]*(?:[0-9]{4}|\([cC]\)|©|<|\[))|"
    r"Copyright (?!Holder|Owner|Licen|Notice|Law|Act\b)(?=\p{Lu})|"
    r"(?:\([cC]\)|©) *(?:(?i:copyright)|[0-9]{4}|\p{Lu}\p{Ll}+ \p{Lu})|(?i:all rights reserved)[^\p{L}\p{N}\n]*$)[^\n]*$"
)


def canonical(text: Column) -> Column:
    """Canonical form of ``text``, line by line."""
    out = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    for pattern, spelling in SPELLINGS.items():
        out = F.regexp_replace(out, pattern, spelling)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, party in PARTIES.items():
        out = F.regexp_replace(out, pattern, party)
    return out


def _as_one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _paragraphs(canon: Column) -> Column:
    return F.transform(F.split(canon, r"\n\s*\n"), _as_one_line)


def complete_texts() -> dict[str, str]:
    """Licence identifier -> its complete text."""
    folder = files("ledgerline.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def known_digests(spark: SparkSession, licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per known text or paragraph: ``license, digest, complete``.

    ``licenses`` replaces the notices and complete texts of this module.
    """
    if licenses is None:
        licenses = {name: list(texts) for name, texts in KNOWN_LICENSES.items()}
        for name, text in complete_texts().items():
            licenses.setdefault(name, []).append(text)
    rows = [(name, text) for name, texts in licenses.items() for text in texts]
    known = spark.createDataFrame(rows, "license string, text string").select("license", canonical(F.col("text")).alias("canon"))
    whole = known.select("license", _as_one_line(F.col("canon")).alias("part"), F.lit(True).alias("complete"))
    parts = known.select("license", F.explode(_paragraphs(F.col("canon"))).alias("part"), F.lit(False).alias("complete"))
    parts = parts.filter(F.size(F.split("part", " ")) >= PARAGRAPH_WORDS)
    # Several licences say this of their own text.
    parts = parts.filter(~F.contains("part", F.lit("everyone is permitted to copy and distribute verbatim")))
    digests = whole.unionByName(parts).groupBy(F.sha2("part", 256).alias("digest")).agg(
        F.collect_set("license").alias("names"), F.max("complete").alias("complete")
    )
    own = digests.filter(F.col("complete") | (F.size("names") == 1))
    return own.select(F.explode("names").alias("license"), "digest", "complete")


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are or hold a known licence.

    Returns ``id, licenses`` (sorted), ``whole_text`` (the document is nothing but
    the licence) and ``n_lines`` (its lines that are a licence, notice or paragraph).
    """
    texts = docs.select(docs[id_col].alias("id"), canonical(docs[text_col].cast("string")).alias("canon"))

    def parts_of(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("part")))

    parts = F.concat(
        parts_of("whole", F.array(_as_one_line(F.col("canon")))),
        parts_of("line", F.transform(F.split("canon", "\n"), lambda x: F.trim(x))),
        parts_of("paragraph", _paragraphs(F.col("canon"))),
    )
    digests = texts.select("id", F.explode(parts).alias("x")).filter("x.part != ''")
    digests = digests.select("id", "x.kind", F.sha2("x.part", 256).alias("digest"))
    return (
        digests.join(F.broadcast(known), "digest")  # a fixed list of known texts
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.max((F.col("kind") == "whole") & F.col("complete")).alias("whole_text"),
            F.count_if(F.col("kind") == "line").alias("n_lines"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that is or holds a known licence text or notice."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licenses(docs, known_digests(spark)).withColumnRenamed("id", "doc_id")

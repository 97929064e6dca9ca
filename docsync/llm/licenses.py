"""Recognition of licence texts by canonical digests.

Copies of a licence differ in case, punctuation, line breaks, copyright holders
and spelling.  With those differences removed, equal licences have equal
digests, so a scan is a hash join of whole texts with the known digests.
Texts are a whole document or a whole line, as notices take one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_TEXTS = Path(__file__).parent / "known_licenses"
# One-line notices in common use and the licences they name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
)
# Spellings that make no difference to a licence's meaning.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement":
    "noninfringement", "acknowledgement": "acknowledgment", "organisation": "organization",
    "favour": "favor", "whilst": "while", "fulfil": "fulfill", "judgement": "judgment",
    "merchantibility": "merchantability", "per cent": "percent", "copyright owner": "copyright holder",
}
# Copyright statements at the start of a line.  One ends with its sentence (but not
# behind an initial or "Inc."), before the first words of a licence, or with the line.
COPYRIGHT = (
    r"^(?:\W*(?:(?i:portions\s+)?(?i:copyright\b\W*(?:c\b|©|\d|<)|©|\(c\)\W*\d).*?"
    r"(?:(?<=\p{L}{3}|>)(?<!\b(?i:inc|ltd|corp|llc|bros|univ))\.\s+(?=\p{Lu})"
    r"|(?<!\b(?i:not)\s)(?=\b(?i:licen[sc]ed under|released under|this (?:work|software) is|permission (?:is|to)|redistribution and"
    r"|everyone is permitted|all rights reserved))|$)"
    r"|(?i:all rights reserved)(?:\.\s+|\W*$)))+")
# Where a licence names its holder, after the words in the first group.
HOLDER = (r"\b(neither the names? of|provided by|in no event shall) .{1,100}? "
          r"(nor the names of its|and|or) contributors\b")
HEADING_WORDS = 12
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_line(line: Column) -> Column:
    """Lower case, words only, common spelling; copyright statements are left out."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, COPYRIGHT, "")), r"[^\p{L}\p{N}]+", " "))
    for other, common in SPELLINGS.items():
        words = F.replace(words, F.lit(other), F.lit(common))
    return words


def canonical_texts(text: Column) -> Column:
    """Canonical forms as (line, words): the whole text has line 0, its lines count from 1.

    Lines without words are left out, as is the whole of a text without any.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        (i + 1).alias("line"), canonical_line(line).alias("words")))
    full = F.filter(lines, lambda x: x["words"] != "")
    joined = F.array_join(F.transform(full, lambda x: x["words"]), " ")
    whole = F.struct(F.lit(0).alias("line"), F.regexp_replace(joined, HOLDER, "$1 $2 contributors").alias("words"))
    return F.when(F.size(full) > 0, F.concat(F.array(whole), full))


def known_digests(texts: DataFrame) -> DataFrame:
    """(license, digest) of a table of (license, text); equal digests keep the first name."""
    whole = canonical_texts(F.col("text"))[0]["words"]
    return (texts.select("license", F.sha2(whole, 256).alias("digest")).where("digest IS NOT NULL")
            .groupBy("digest").agg(F.min("license").alias("license")))


def usual_forms(text: str) -> Iterator[str]:
    """A licence text as it is, without its headings, and without what follows its terms."""
    terms, end, _ = text.partition(END_OF_TERMS)
    for form in {text, terms, terms + end}:
        yield form
        while (heading := re.match(r"\s*(\S.*?)\n\s*\n", form, re.S)) and len(heading[1].split()) <= HEADING_WORDS:
            form = form[heading.end():]
            yield form


def common_licenses(spark: SparkSession) -> DataFrame:
    """Licence texts and one-line notices that come with the library."""
    texts = [(p.stem, form) for p in sorted(KNOWN_TEXTS.glob("*.txt"))
             for form in usual_forms(p.read_text(encoding="utf-8"))]
    return spark.createDataFrame([*texts, *NOTICES], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, license) for every document or line that is a known licence text.

    Line 0 stands for the whole document.  Null texts match nothing.
    """
    texts = docs.select("doc_id", F.explode(canonical_texts(F.col("text"))).alias("t"))
    return (texts.select("doc_id", "t.line", F.sha2("t.words", 256).alias("digest"))
            .join(known_digests(known), "digest").select("doc_id", "line", "license"))

"""License notices in text: licenses named with their version, and the usual notice texts.

Both are found in the same way.  Every ``WINDOW`` words in a row, from every word on, form
a window, described by its ``WINDOW - 1`` word pairs.  Each of ``BANDS`` bands holds the
least pair under an order of its own; a template is looked at where a band agrees.

* Notice texts are templates of many words.  ``WINDOW`` unchanged words agree with theirs in
  every band.  A notice counts if the text there holds enough of the template's word pairs.
* Names are told by two words, such as "mit license" or "under gplv3".  Three windows hold
  such a pair, and in each band it is the least of one of them with a probability of a half,
  so that one of 4096 is missed.  The words around it must then name license and version
  exactly, after words such as "under the terms of the"; the longest name is reported.

Words are letters and digits in lower case; dots inside numbers belong to them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.llm.staging import with_values

WINDOW = 4
BANDS = 12
# Bands that notice texts use; they have many windows, so that few bands find them.
NOTICE_BANDS = 3
# Words before and behind a pair that may belong to the same name.
AROUND = 24

# Notice texts of common licenses; those that name their license are found by the name.
TEMPLATES = {
    "Apache-2.0 notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "ISC notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense notice": "This is free and unencumbered software released into the public domain",
    "Zlib notice": "In no event will the authors be held liable for any damages arising from the use of this software",
}

# What may stand before a name: it makes the name a notice.
LEAD = r"\b(?:(?:under|terms of|terms and conditions of|subject to|license identifier)(?: (?:an?|the|terms|and|conditions|of|either))*) (?:version \d+(?:\.\d+)* of the )?"
LICENSE = " (?:public )?licen[sc]e"
VERSION = r"(?: (?:[al]?gpl|mpl|epl|cddl|eupl))?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?(\d+(?:\.\d+)*)\b"
# Names in lower case, with one space for everything between words; the first that fits counts.
VERSIONED = {
    "AGPL": f"(?:gnu )?(?:affero general{LICENSE}|agpl)",
    "LGPL": f"(?:gnu )?(?:(?:lesser|library) general{LICENSE}|lgpl)",
    "GPL": f"(?:gnu )?(?:general{LICENSE}|gpl)",
    "MPL": f"(?:mozilla{LICENSE}|mpl)",
    "EPL": f"(?:eclipse{LICENSE}|epl)",
    "CDDL": f"(?:common development and distribution{LICENSE}|cddl)",
    "EUPL": f"(?:european union{LICENSE}|eupl)",
    "BSL": f"(?:boost software{LICENSE}|bsl)",
    "Artistic": f"artistic(?:{LICENSE})?",
    "Apache": f"apache(?: software)?(?:{LICENSE})?",
}
CREATIVE_COMMONS = {
    "NC": "(?: non ?commercial| nc)",
    "SA": "(?: share ?alike| sa)",
    "ND": "(?: no ?deriv(?:ative)?s?(?: works)?| nd)",
}
PLAIN = {
    "CC0-1.0": r"(?:cc0|creative commons zero)(?: (?:v ?)?1\.0)?(?: universal)?",
    "BSD-3-Clause": f"(?:(?:3 clause|three clause|new|modified|revised) bsd{LICENSE}|bsd 3 clause)",
    "BSD-2-Clause": f"(?:(?:2 clause|two clause|simplified|freebsd) bsd{LICENSE}|bsd 2 clause)",
    "BSD": f"bsd(?: style)?{LICENSE}",
    "MIT": f"(?:(?:mit|expat)(?: x11)?{LICENSE}|(?<=license identifier )mit)",
    "ISC": f"(?:isc{LICENSE}|(?<=license identifier )isc)",
    "Zlib": f"(?:zlib{LICENSE}|(?<=license identifier )zlib)",
    "Unlicense": "unlicense",
}
_CC = f"(?:creative commons|cc) (?:attribution|by)(?:{'|'.join(CREATIVE_COMMONS.values())})*"
# A name without version needs the word license or its initials; "apache" and "artistic" alone say nothing.
_NAMES = [
    *[f"{name}{VERSION}" for name in [_CC, *VERSIONED.values()]], _CC, *PLAIN.values(),
    *[f"(?!(?:apache|artistic)(?! (?:software )?licen)){name}" for name in VERSIONED.values()],
]
NAMED = LEAD + "(?:" + "|".join(_NAMES) + r")\b"


def _license_of(name: Column) -> Column:
    """The license that a match of ``NAMED`` stands for, such as ``GPL-3.0``, or ``GPL`` without a version."""
    behind, before = F.regexp_extract(name, r"(\d+(?:\.\d+)*)$", 1), F.regexp_extract(name, r" version (\d+(?:\.\d+)*) of the ", 1)
    number = F.when(behind != "", behind).otherwise(before)
    version = F.when(number == "", "").when(number.contains("."), F.concat(F.lit("-"), number)).otherwise(F.concat(F.lit("-"), number, F.lit(".0")))
    fits = lambda pattern: name.rlike(f"{LEAD}{pattern}(?:{VERSION})?$")
    parts = [F.when(name.rlike(f"{pattern}\\b"), f"-{part}").otherwise("") for part, pattern in CREATIVE_COMMONS.items()]
    found = F.when(fits(_CC), F.concat(F.lit("CC-BY"), *parts, version))
    for license_, pattern in PLAIN.items():
        found = found.when(name.rlike(f"{LEAD}{pattern}$"), license_)
    for license_, pattern in VERSIONED.items():
        found = found.when(fits(pattern), F.concat(F.lit(license_), version))
    return found


# Pairs of words of which every name behind ``LEAD`` has one.
_SHORT_NAMES = ("gpl", "lgpl", "agpl", "mpl", "epl", "cddl", "eupl", "bsl")
_NUMBERS = ("", *[f"{v}{n}" for v in ("", "v") for n in ("1", "1.0", "1.1", "1.2", "2", "2.0", "2.1", "3", "3.0")])
_SINGLE = ("apache", "artistic", "cc", "cc0", "creative", "unlicense", "mit", "isc", "zlib", *map("".join, product(_SHORT_NAMES, _NUMBERS)))
NAME_PAIRS = [
    *product(("under", "of", "to", "identifier", "a", "an", "the", "terms", "conditions", "and", "either", "gnu"), _SINGLE),
    *product(("public", "software", "distribution", "apache", "artistic", "mit", "expat", "x11", "isc", "zlib", "bsd", "style", "general", "union"), ("license", "licence")),
    ("clause", "bsd"), ("bsd", "3"), ("bsd", "2"),
]

# Splits words, but not numbers such as 2.0; a mark that ends a sentence stays at its word.
_BETWEEN = r"(?!(?<=\d)\.\d)(?!(?<!\bv)[.!?](?:\s|$))[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _pair(one: Column, two: Column) -> Column:
    """A hash of two words, without the marks that end sentences."""
    return F.xxhash64(F.rtrim(one, F.lit(".!?")), F.rtrim(two, F.lit(".!?")))


def _pairs(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))), lambda i: _pair(F.get(words, i - 1), F.get(words, i)))


def _least(pairs: list[Column]) -> Column:
    """For every band the least pair, each time after turning the bits of all pairs a little further."""
    turned = [[F.shiftleft(p, n).bitwiseOR(F.shiftrightunsigned(p, 64 - n)) for p in pairs] for n in range(1, 5 * BANDS, 5)]
    return F.array(*[F.least(*band) if len(band) > 1 else band[0] for band in turned])


def _windows(texts: DataFrame) -> DataFrame:
    """``texts`` (with ``words``) once for every window: its place ``at``, ``band`` and ``least``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    placed = texts.withColumn("at", F.explode(starts))
    each = [_pair(F.get("words", F.col("at") + j), F.get("words", F.col("at") + j + 1)).alias(f"pair{j}") for j in range(WINDOW - 1)]
    return placed.select("*", *each).select(*placed.columns, F.posexplode(_least([F.col(f"pair{j}") for j in range(WINDOW - 1)])).alias("band", "least"))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, *, percent: int = 80) -> DataFrame:
    """``doc_id, license, at, percent``: one row per document and license notice in it.

    ``docs`` needs ``doc_id`` and ``text``.  A notice text counts where at least ``percent``
    of its word pairs stand within twice its length.  ``at`` counts the words before the
    first window that led to it, or before the phrase that names a license.
    With ``templates`` of your own, only these are looked for; they need ``WINDOW`` words.
    Empty and null texts have no notices, and rows repeating a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(list((templates or TEMPLATES).items()), "license string, notice string").withColumn("words", _words("notice"))
    notices = _windows(notices.withColumn("wanted", F.array_distinct(_pairs(F.col("words"))))).where(F.col("band") < NOTICE_BANDS)
    known = notices.select("least", "license", "wanted", F.size("words").alias("length"), F.col("at").alias("inside"))
    if templates is None:
        names = spark.createDataFrame(NAME_PAIRS, "one string, two string").select(F.explode(_least([_pair(F.col("one"), F.col("two"))])).alias("least"))
        known = known.unionByName(names.distinct(), allowMissingColumns=True)
    # The templates are a constant of some ten thousand rows.
    found = _windows(docs.select("doc_id", _words("text").alias("words"))).join(F.broadcast(known), "least")
    # A notice's length before and behind the place where it should begin, or the words around a name.
    behind = F.coalesce(F.col("inside") + F.floor(F.col("length") / 2), F.lit(AROUND)).cast("int")
    begin = F.greatest(F.col("at") - behind, F.lit(0))
    near = F.slice("words", begin + 1, F.coalesce(2 * F.col("length"), F.lit(2 * AROUND + WINDOW)))
    found = with_values(found, begin=begin, near=near).drop("words")

    share = 100 * F.size(F.array_intersect("wanted", _pairs(F.col("near")))) / F.size("wanted")
    around = F.array_join("near", " ")
    phrases = F.array_distinct(F.regexp_extract_all(around, F.lit(f"({NAMED})"), F.lit(1)))
    is_notice = F.col("license").isNotNull()
    found = found.withColumn("name", F.explode(F.when(is_notice, F.array(F.lit(""))).otherwise(phrases)))
    before = F.size(F.split(F.call_function("substring_index", around, F.col("name"), F.lit(1)), " ")) - 1
    held = found.select(
        "doc_id",
        F.coalesce("license", _license_of(F.col("name"))).alias("license"),
        F.when(is_notice, F.col("at")).otherwise(F.col("begin") + before).alias("at"),
        F.when(is_notice, share).otherwise(100.0).alias("percent"),
        # A name that begins later may be cut off here; it has windows of its own.
        (is_notice | (before <= AROUND + WINDOW)).alias("whole"),
    )
    held = held.where(F.col("whole") & (F.col("percent") >= percent))
    return held.groupBy("doc_id", "license").agg(F.min("at").alias("at"), F.max("percent").alias("percent"))

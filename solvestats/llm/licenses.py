"""Licence notices in documents, found with MinHash bands and then verified.

Documents are read as overlapping windows of words.  A window and a licence
template that share many word shingles are likely to share a MinHash value;
each band is one value, and there are enough bands for a window that holds a
whole template to meet it almost surely.  A retrieved template counts only if
the window really contains its shingles.

Templates come in two lengths with windows to match, since a short notice
would drown in a long window.  Documents and windows are set aside beforehand
that hold none of a few phrases, of which every sufficiently complete copy of
a template has at least one; this loses no match.  All steps are Spark SQL.

Whole licence texts lie in the folder ``license_texts``, one file per licence
named after its SPDX identifier; a new file adds a licence.  Licences borrow
from each other, so a licence counts only if no other one explains the same
words of the document and more.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from importlib import resources
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 3
# Share of a template's shingles that a window must hold.
CONTAINED = 0.8
# Longest template, in words, for each window length, and bands that retrieve
# a contained template with a chance of 99.9 % or more.
CLASSES = [(8, 12, 24), (28, 42, 40)]
LONGEST = CLASSES[-1][0]
# Shorter paragraphs of licence texts are headings.
PARAGRAPH = 12

# Notices by which works name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["either version 2 of the License, or (at your option) any later version"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
}


def known_licenses() -> dict[str, list[str]]:
    """Notices, and the paragraphs of the stored licence texts, by licence."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        paragraphs = re.split(r"\n\s*\n", file.read_text(encoding="utf-8"))
        known.setdefault(file.name.removesuffix(".txt"), []).extend(p for p in paragraphs if len(p.split()) >= PARAGRAPH)
    return known


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    last = F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))


def _bands(shingles: Column, bands: int) -> Column:
    """The smallest hash under each of ``bands`` hash functions."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.array(*[least(band) for band in range(bands)])


def _template_table(spark: SparkSession, templates: Mapping[str, list[str]]) -> DataFrame:
    """Templates as words and shingles; longer ones as pieces that overlap by half."""
    rows = [(name, sum(len(t.split()) for t in texts), text) for name, texts in templates.items() for text in texts]
    last = F.greatest(F.size("whole") - LONGEST + 1, F.lit(1))
    starts = F.array_union(F.sequence(F.lit(1), last, F.lit(LONGEST // 2)), F.array(last))
    return (
        spark.createDataFrame(rows, "license string, length long, template string")
        .withColumn("whole", _words(F.col("template")))
        .select("license", "length", F.explode(F.transform(starts, lambda i: F.slice("whole", i, LONGEST))).alias("words"))
        .withColumn("shingles", F.array_distinct(_shingles(F.col("words"))))
    )


def _any_of(phrases: Iterable[Sequence[str]]) -> str:
    """A pattern for any of the phrases, given as parts, that tries shared beginnings once."""
    heads: dict[str, list[Sequence[str]]] = {}
    for phrase in phrases:
        heads.setdefault(phrase[0], []).append(phrase[1:])
    return "(?:" + "|".join(head + (_any_of(rests) if all(rests) else "") for head, rests in heads.items()) + ")"


def _telling_phrases(templates: list[list[str]]) -> str:
    """A pattern that every text (in lower case) containing a template meets.

    A text may lack up to a fifth of a template's shingles, so it has at least
    one of any larger set of them.  Long shingles are rare elsewhere.
    """
    chosen: set[tuple[str, ...]] = set()
    for words in templates:
        shingles = dict.fromkeys(tuple(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE + 1, 1)))
        spare = int((1 - CONTAINED) * len(shingles) + 1e-9)
        chosen.update(sorted(shingles, key=lambda s: (-len("".join(s)), s))[:spare + 1])
    gap = r"[^\p{L}\p{N}]+"
    return r"(?<![\p{L}\p{N}])" + _any_of([list(chain(*([gap, *word] for word in s)))[1:] for s in sorted(chosen)])


def find_licenses(docs: DataFrame, templates: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Licences named in each document; one row per row of ``docs``.

    Returns ``doc_id``, ``n_licenses`` and ``licenses`` (names in order).
    ``templates`` gives texts of ``SHINGLE`` or more words by licence, by
    default those of ``known_licenses``.  Of texts longer than the classes
    allow, any piece of that length counts.  Their table, a few megabytes for
    the known licences, is sent to every task.

    Of several licences that hold the same words found in a document, the one
    that explains most of them is named, then the shortest one; licences equal
    in both are all named.  Null and empty texts name no licence.
    """
    table = _template_table(docs.sparkSession, known_licenses() if templates is None else templates)
    telling = _telling_phrases([r.words for r in table.select("words").collect()])
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    texts = keyed.filter(F.lower("text").rlike(telling)).withColumn("words", _words(F.col("text"))).select("doc_id", "version", "words")

    matches, shortest = None, 0
    for longest, window, bands in CLASSES:
        own = table.filter(F.size("words").between(shortest + 1, longest)).select("license", "length", "shingles")
        shortest = longest
        # Windows overlap by a template's length, so one of them holds it whole.
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - longest + 1, F.lit(1)), F.lit(window - longest + 1))
        windows = (
            texts.select("doc_id", "version", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("w"))
            .filter(F.array_join("w", " ").rlike(telling))
            .select("doc_id", "version", F.array_distinct(_shingles(F.col("w"))).alias("held"))
            .withColumn("bands", _bands(F.col("held"), bands))
        )
        known = own.withColumn("bands", _bands(F.col("shingles"), bands)).select(
            "license", "length", "shingles", F.posexplode("bands").alias("band", "value"))
        met = (
            windows.select("doc_id", "version", "held", F.posexplode("bands").alias("band", "value"))
            .join(F.broadcast(known), ["band", "value"])
        )
        shared = F.array_intersect("held", "shingles")
        good = met.filter(F.size(shared) / F.size("shingles") >= CONTAINED).select(
            "doc_id", "version", "license", "length", F.explode(shared).alias("shingle"))
        matches = good if matches is None else matches.unionByName(good)

    def explained(a: Column, b: Column) -> Column:
        """Whether licence b accounts for all that was found of licence a, and better."""
        better = (F.size(b["shingles"]) > F.size(a["shingles"])) | (b["length"] < a["length"])
        return better & (F.size(F.array_except(a["shingles"], b["shingles"])) == 0)

    named = (
        matches.groupBy("doc_id", "version", "license", "length").agg(F.collect_set("shingle").alias("shingles"))
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("license", "length", "shingles"))).alias("found"))
        .select("doc_id", "version", F.filter(
            "found", lambda a: ~F.exists("found", lambda b: explained(a, b))).getField("license").alias("licenses"))
    )
    same = F.expr("d.doc_id <=> n.doc_id AND d.version <=> n.version")
    return keyed.drop("text").alias("d").join(named.alias("n"), same, "left").select(
        "d.doc_id", F.coalesce(F.size("licenses"), F.lit(0)).cast("long").alias("n_licenses"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))

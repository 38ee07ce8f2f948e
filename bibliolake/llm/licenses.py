"""License scans: which known license notices and license texts a text contains.

MinHash bands of each notice name up to 32 of its five-word shingles, however long it is. Texts that
hold a quarter of these are compared in full: the share of all the notice's shingles in one window of
the text decides. Windows are two to four times as long as the notice and overlap by half, so every
copy lies whole in one of them. Of a notice that is there by 0.8, a band's shingle is missing with a
chance of 0.2, so the chance that three quarters are missing is negligible.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bibliolake.llm.corpus import read_table, written

SHINGLE, BANDS = 5, 32

# Short notices by which texts declare their license, with the license's SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "licensed under the BSD 3-Clause License"),
    ("MIT", "licensed under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation, either version {version} "
             "of the License, or (at your option) any later version.")
      for name, what, kind, version in [
          ("AGPL-3.0", "program", "Affero ", "3"), ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"),
          ("LGPL-2.1", "library", "Lesser ", "2.1"), ("LGPL-3.0", "library", "Lesser ", "3")]),
]


def license_texts() -> list[tuple[str, str]]:
    """The full texts of common licenses, with their SPDX identifiers."""
    return [(f.stem, f.read_text(encoding="utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where ``use`` refers to ``value`` many times, also from within other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of the runs of five words, in order; words are letters and digits in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return computed_once(words, lambda known: F.transform(
        F.when(F.size(known) >= SHINGLE, F.sequence(F.lit(0), F.size(known) - SHINGLE)),
        lambda i: F.xxhash64(*[F.get(known, i + k) for k in range(SHINGLE)])))


def bands(hashes: Column) -> Column:
    """The distinct shingles that come first under the bands' orders."""
    def first(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.struct(
            F.xxhash64(h, F.lit(band)).alias("order"), h.alias("shingle"))))["shingle"]

    return F.array_distinct(F.array(*[first(b) for b in range(BANDS)]))


def scan_notices(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """The notices in ``docs (doc_id, text)``, one row for each document and license.

    ``notices`` has ``license`` and ``notice``, which may be a full license text; a license may have
    several. Returns ``doc_id, license, containment, first_word``: the largest share of a notice's
    shingles found in one window, at least ``least``, and the first word found of the earliest such
    window. Where notices match the same words, as those of two versions of a license do, only the one
    that fits best counts, and of equals the longest; notices side by side all count. Notices and texts
    of fewer than five words match nothing, nor do nulls. Rows that share an id are reported together;
    a null id is one of them.
    """
    known = written(notices.select(
        "license", F.xxhash64("license", "notice").alias("template"),
        "notice", F.array_distinct(shingles(F.col("notice"))).alias("wanted")).where(F.size("wanted") > 0).select(
        "license", "template", "wanted", F.size("wanted").alias("size"), bands(F.col("wanted")).alias("bands"),
        # Half the width of a window: the power of two from the notice's length on.
        F.pow(F.lit(2), F.ceil(F.log2(F.size(shingles(F.col("notice")))))).cast("int").alias("half")), "notices")

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    firsts = known.select("template", F.size("bands").alias("n"), F.explode("bands").alias("shingle"))
    retrieved = written(texts.select("key", F.explode(shingles(F.col("text"))).alias("shingle")).join(
        firsts, "shingle").groupBy("key", "template", "n").agg(F.count_distinct("shingle").alias("found")).where(
        "4 * found >= n").select("key", "template"), "retrieved")

    placed = texts.join(retrieved.select("key").distinct(), "key", "left_semi").select(
        "doc_id", "key", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    wanted = known.select("license", "template", "size", "half", F.explode("wanted").alias("shingle"))
    hits = placed.join(wanted, "shingle").join(retrieved, ["key", "template"], "left_semi")
    # Each shingle lies in two windows: the one that starts at its half width, and the one before.
    start = F.col("at") - F.col("at") % F.col("half")
    windows = hits.withColumn("start", F.explode(F.array(start, start - F.col("half")))).groupBy(
        "doc_id", "key", "license", "template", "size", "start").agg(
        (F.count_distinct("shingle") / F.col("size")).alias("containment"), F.min("at").alias("first_word"),
        F.collect_set("at").alias("at")).where(F.col("containment") >= least)
    # A notice stands if it is the best one for some of its words.
    fit = F.struct("containment", "size")
    same = Window.partitionBy("doc_id", "key", "at")
    return windows.withColumn("at", F.explode("at")).select(
        "*", fit.alias("fit"), F.max(fit).over(same).alias("best")).where("fit = best").groupBy(
        "doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices and license texts in all ``documents``."""
    notices = spark.createDataFrame(NOTICES + license_texts(), "license string, notice string")
    return scan_notices(read_table(spark, data_dir, "documents"), notices)

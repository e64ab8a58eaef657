"""License notices in documents, found by MinHash bands over text windows.

Documents are read in overlapping windows of words, where they hold a pair of
words that a notice can't do without. A window's shingles are
hashed, and bands of their minimum hashes retrieve templates that share a band.
A match needs exact containment: the share of the template's shingles that the
window holds. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices, by SPDX license identifier. A match must hold all that stands in braces, which tells similar licenses apart.
NOTICES = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}.",
    "MIT": "Released {under the MIT License}.",
    "GPL-3.0": "This work is licensed under the {GNU General Public License, version 3}.",
    "CC-BY-NC-4.0": "Licensed under {CC BY-NC 4.0}.",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products
        derived} from this software without specific prior written permission.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# The first sentence of all BSD licenses, which alone doesn't tell which one it is.
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"
TEXTS = Path(__file__).parent / "license_texts"  # whole licenses
# What tells a whole license from others with much the same text.
MARKS = {"GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "BSD-2-Clause": "distribution. This software",
         "BSD-3-Clause": "endorse or promote products derived"}
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_HEADER = """you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} as published by
    the Free Software Foundation, either {{version {version} of the License}}, or (at your option) any later version."""
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def usual_notices() -> list[tuple[str, str]]:
    """License and notice: `NOTICES`, whole texts, standard headers, and the short wordings in which licenses are named."""
    found = [*NOTICES.items(), ("BSD", BSD)]
    found += [(path.stem, f"{path.read_text()} {{{MARKS.get(path.stem, '')}}}") for path in sorted(TEXTS.glob("*.txt"))]
    for kind, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")):
        name, own = GNU[kind], f"{kind}-{version}" + ".0" * (version != "2.1")
        found += [(own, GNU_HEADER.format(name=name, version=version))]
        found += [(own, f"{{{wording}}}") for wording in (
            f"under the GNU {name} Public License version {version}", f"under the GNU {name} Public License v{version}",
            # Not just "under version 3 of": the GNU licenses' own texts name each other so.
            *(f"{verb} under version {version} of the GNU {name} Public License" for verb in ("is licensed", "released", "distributed")),
            f"under the terms of the GNU {name} Public License version {version}",
            f"under the GNU {kind} v{version}", f"under the {kind}v{version}", f"under {kind}v{version}", f"under the {own}", f"under {own}")]
    for kind, name in CREATIVE.items():
        for version in ("4.0", "3.0", "2.5", "2.0"):
            found += [(f"CC-{kind}-{version}", f"{{{wording}}}") for wording in (
                f"Creative Commons {name} {version}", f"under CC {kind} {version}", f"under a CC {kind} {version}", f"under the CC {kind} {version}",
                f"creativecommons.org/licenses/{kind}/{version}")]
    for own, names in {"MIT": ["MIT"], "Apache-2.0": ["Apache 2.0", "Apache-2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2.0"],
                       "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
                       "ISC": ["ISC"], "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
                       "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"], "Unlicense": ["Unlicense"]}.items():
        for name in names:
            full = name if "License" in name or "CC0" in name else f"{name} License"
            found += [(own, f"{{under the {full}}}"), (own, f"{{under {full}}}")]
    tags = {own for own, _ in found} - {"BSD"}
    return list(dict.fromkeys(found + [(own, f"{{SPDX-License-Identifier: {own}}}") for own in sorted(tags)]))


WIDTH, BANDS = 2, 24  # words a shingle; bands of one minimum hash each


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once a row, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    return _with(words, lambda own: F.array_distinct(F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - (WIDTH - 1), F.lit(0))), lambda word, i: F.xxhash64(word, F.get(own, i + 1)))))


def _bands(shingles: Column) -> Column:
    lowest = lambda own, i: F.array_min(F.transform(own, lambda s: F.xxhash64(s, F.lit(i))))
    return _with(shingles, lambda own: F.array(*[F.xxhash64(F.lit(i), lowest(own, i)) for i in range(BANDS)]))


def _places(size: int, least: int) -> Column:
    """Where windows of `size` words start that hold a sought pair of words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(max(1, size // 4)))
    near = F.filter(starts, lambda start: F.exists("marks", lambda mark: (mark >= start) & (mark < start + size - 1)))
    return F.transform(near, lambda start: F.struct(F.lit(size).alias("window"), start.alias("start"), F.lit(least).alias("least")))


def _longest_first(words: Column) -> Column:
    """The shingles, those of the longest and thus rarest words first."""
    pair = lambda own: lambda word, i: F.struct((-F.length(word) - F.length(F.get(own, i + 1))).alias("rank"), F.xxhash64(word, F.get(own, i + 1)).alias("shingle"))
    return _with(words, lambda own: F.array_distinct(F.transform(
        F.array_sort(F.transform(F.slice(own, 1, F.greatest(F.size(own) - (WIDTH - 1), F.lit(0))), pair(own))), lambda p: p["shingle"])))


def license_templates(spark: SparkSession, notices: dict[str, str] | list[tuple[str, str]] | None = None) -> DataFrame:
    """`license`, `size` in words, `shingles` and `required` shingles of each notice; `usual_notices` by default."""
    rows = usual_notices() if notices is None else list(notices.items()) if isinstance(notices, dict) else notices
    words = spark.createDataFrame(rows, "license string, notice string").select(
        "license", _words(F.col("notice")).alias("words"), F.expr(r"regexp_extract_all(notice, r'\{([^}]*)\}', 1)").alias("marked"))
    return words.select("license", F.size("words").alias("size"), _longest_first(F.col("words")).alias("shingles"),
                        F.array_distinct(F.flatten(F.transform("marked", lambda m: _longest_first(_words(m))))).alias("required"))


def find_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and license found in its whole text: the id, `license` and `containment`.

    `templates` comes from `license_templates`; it must be small enough to send
    to every executor. A template of m words is sought in windows of the power of
    two from which a quarter can go and m words remain. Windows start at every
    quarter, so one holds the whole notice, at a similarity of about 0.3 or more:
    one of 24 bands then agrees with a probability over 0.999.
    """
    templates = templates.filter("size(shingles) > 0").withColumn("window", F.pow(2, F.ceil(F.log2(F.col("size") / 0.75))).cast("int"))
    needed = F.ceil(F.size("shingles") * percent / 100).cast("int")
    # A match lacks too few shingles to lack all of these.
    sure = F.when(F.size("required") > 0, F.slice("required", 1, 1)).otherwise(F.slice("shingles", F.lit(1), F.size("shingles") - needed + 1))
    # Few values: one row for each size of window.
    plan = templates.groupBy("window").agg(F.min(needed).alias("least"), F.array_distinct(F.flatten(F.collect_list(sure))).alias("sure")).collect()
    if not plan:
        return docs.select(F.col(id_column), F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)
    sought = ", ".join(f"{v}L" if v > -(2**63) else "-9223372036854775807L - 1L" for v in sorted({v for row in plan for v in row["sure"]}))
    words = docs.select(F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    # As in `_with`, the words are worked out once a row.
    marks = F.expr(f"""get(transform(array(words), own -> filter(transform(
        own, (word, i) -> if(xxhash64(word, get(own, i + 1)) in ({sought}), i + 1, 0)), at -> at > 0)), 0)""")
    likely = words.select("id", "words", marks.alias("marks")).filter("size(marks) > 0")
    windows = likely.select("id", "words", F.explode(F.flatten(F.array(*[_places(row["window"], row["least"]) for row in plan]))).alias("at"))
    windows = windows.select("id", "at.window", "at.least", _shingles(F.expr("slice(words, at.start, at.window)")).alias("own")).filter("size(own) >= least")
    banded = windows.select("id", "window", "own", F.explode(_bands(F.col("own"))).alias("band"))
    sought_bands = templates.select("license", "window", "shingles", "required", F.explode(_bands(F.col("shingles"))).alias("band"))
    share = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    whole = F.size(F.array_except("required", "own")) == 0
    found = banded.join(F.broadcast(sought_bands), ["window", "band"]).filter(whole).select("id", "license", share.alias("containment"))
    return found.filter(F.col("containment") * 100 >= percent).groupBy(F.col("id").alias(id_column), "license").agg(
        F.max("containment").alias("containment"))

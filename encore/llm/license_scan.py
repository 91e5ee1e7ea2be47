"""Licences of files: notices matched to templates, and inheritance from the nearest licence file above.

A notice is a line about licensing, the paragraph or the comment block around it, or the whole text of a licence file.
Notices and templates become sparse TF-IDF vectors of their words, with the document frequencies of all notices in the
corpus. A notice has the licence of the template with the highest cosine, if that is high enough. Templates are common
one-line notices, the headers that licences recommend, and whole licence texts. An SPDX tag names its licence itself. A
file without a notice of its own has the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root

# Short notices as they are commonly written, by SPDX identifier.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NonCommercial 4.0 International License."],
}
# Licences whose whole text is in the folder ``licenses``.
WHOLE_TEXTS = ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
               "MPL-2.0")
GNU_NAMES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_HEADER = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
              "Public License as published by the Free Software Foundation, {version}.")
GNU_VERSIONS = ("either version {0} of the License, or (at your option) any later version", "version {0} of the License",
                "version {0}")
SPDX_TAG = (r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*"
            r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
NOTICE = (r"(?i)licen[cs]ed?\b|spdx-license|permission is hereby granted|redistribution and use|free software:|"
          r"public license")
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
WORD = r"[^a-z0-9.]+|\.+(?![0-9])"
# Between paragraphs stand lines without letters and digits, between comment blocks empty ones.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
BLOCK_END = r"\n[ \t\r]*\n"


def all_templates() -> dict[str, list[str]]:
    """Short notices, standard headers and whole texts of every known licence."""
    found = {name: list(texts) for name, texts in TEMPLATES.items()}
    for license in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        family, number = license.split("-")
        found[license] += [GNU_HEADER.format(work=work, name=GNU_NAMES[family],
                                             version=version.format(number.removesuffix(".0")))
                           for work in ("program", "library") for version in GNU_VERSIONS]
    for license in WHOLE_TEXTS:
        text = pkgutil.get_data("encore.llm", f"licenses/{license}.txt").decode()
        found.setdefault(license, []).append(text)
        if license.startswith(("MIT", "BSD")):
            found[license].append(text.split("\n\n")[0])
    return found


def _terms(notices: DataFrame, text: str) -> DataFrame:
    """One row per key and word, with its count."""
    words = F.explode(F.split(F.lower(F.col(text)), WORD)).alias("term")
    keys = [c for c in notices.columns if c != text]
    return notices.select(*keys, words).where("term != ''").groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def match_templates(notices: DataFrame, templates: Mapping[str, list[str]] | None = None,
                    least: float = 0.6) -> DataFrame:
    """``notice``, ``license`` and ``similarity`` for each distinct notice that is close enough to a template.

    ``notices`` has a key of each distinct text in ``notice``, the text in ``text`` and its number of occurrences in
    ``files``. Without ``templates`` all known ones are used.
    """
    templates = all_templates() if templates is None else templates
    spark = notices.sparkSession
    known = spark.createDataFrame([(name, i, text) for name, texts in templates.items()
                                   for i, text in enumerate(texts)], "license string, variant int, notice string")
    known = _terms(known, "notice")
    seen = _terms(notices.select("notice", "files", "text"), "text")
    total = notices.agg(F.sum("files").alias("total"))
    frequency = (seen.groupBy("term").agg(F.sum("files").alias("df"))
                 .join(known.select("term").distinct(), "term", "full")
                 .join(F.broadcast(total), how="left")
                 .select("term", (F.log((F.coalesce("total", F.lit(0)) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1)
                         .alias("idf")))

    def vectors(terms: DataFrame, keys: list[str]) -> DataFrame:
        weighted = terms.join(frequency, "term").withColumn("w", (1 + F.log("tf")) * F.col("idf"))
        norm = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return weighted.join(norm, keys).select(*keys, "term", (F.col("w") / F.col("norm")).alias("w"))

    left = vectors(seen, ["notice"])
    # The templates are a fixed list of a few thousand words.
    right = F.broadcast(vectors(known, ["license", "variant"]).withColumnRenamed("w", "v"))
    scores = (left.join(right, "term").groupBy("notice", "license", "variant")
              .agg(F.sum(F.col("w") * F.col("v")).alias("similarity")))
    best = scores.groupBy("notice").agg(F.max(F.struct(F.round("similarity", 9).alias("similarity"),
                                                       "license")).alias("best"))
    return (best.where(F.col("best")["similarity"] >= least)
            .select("notice", F.col("best")["license"].alias("license"),
                    F.col("best")["similarity"].alias("similarity")))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.6) -> DataFrame:
    """Licence of every file: ``path``, ``license``, ``similarity``, ``found_in`` and ``inherited``.

    A file's own best notice decides; ``found_in`` is then the file itself. Otherwise it is the directory of the
    nearest licence file above, or in the same directory, and ``inherited`` is true. If neither exists the three are
    null and ``inherited`` is false. Several licence files in one directory: the most similar notice counts, then the
    greatest name. A null path is a file at the top. Null and empty texts have no notice. Every row is a file of its
    own, also where paths are null or repeated. Other columns are ignored. Whole texts are read.
    """
    checkpoint_root(files.sparkSession)
    location = F.coalesce(F.col(path), F.lit(""))
    # A tag counts as written; the other notices are compared without it.
    tags = F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(SPDX_TAG), F.lit(1)))
    rest = F.regexp_replace(F.col(text), SPDX_TAG, "")
    whole = F.when(location.rlike(LICENSE_FILE), F.array(rest)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(rest, "\n"), F.split(rest, PARAGRAPH_END), F.split(rest, BLOCK_END), whole)
    parts = F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE)))
    about = F.col(text).rlike(NOTICE)
    own = files.select(F.monotonically_increasing_id().alias("_row"), F.col(path).alias("path"), location.alias("_at"),
                       F.when(about, parts).alias("_parts"), F.when(about, tags).alias("_tags")).checkpoint()
    notices = own.select("_row", "_at", F.explode("_parts").alias("text")).withColumn("notice", F.md5("text"))
    matched = match_templates(notices.groupBy("notice", "text").agg(F.count(F.lit(1)).alias("files")), least=least)
    tagged = own.select("_row", "_at", F.explode("_tags").alias("tag")).select(
        "_row", "_at", F.lit(1.0).alias("similarity"),
        F.regexp_replace("tag", r"-only\b|-or-later\b|\+", "").alias("license"))
    best = F.max(F.struct("similarity", "license")).alias("own")
    found = (notices.select("_row", "_at", "notice").join(matched, "notice")
             .select("_row", "_at", "similarity", "license").union(tagged).groupBy("_row", "_at").agg(best))
    folder = F.regexp_replace("_at", "/?[^/]*$", "")
    holders = (found.where(F.col("_at").rlike(LICENSE_FILE)).groupBy(folder.alias("_folder"))
               .agg(F.max("own").alias("given")))
    # Every distinct directory looks up each directory above it; the longest path is the nearest.
    parts = F.split("_folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                  lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("_above")
    folders = own.select(folder.alias("_folder")).distinct().select("_folder", above).distinct()
    nearest = (folders.join(holders.withColumnRenamed("_folder", "_above"), "_above").groupBy("_folder")
               .agg(F.max(F.struct(F.length("_above"), "_above", "given")).alias("near")))
    result = (own.select("_row", "path", "_at", folder.alias("_folder")).join(found.drop("_at"), "_row", "left")
              .join(nearest, "_folder", "left"))
    has_own, given = F.col("own").isNotNull(), F.coalesce("own", F.col("near")["given"])
    return result.select("path", given["license"].alias("license"), given["similarity"].alias("similarity"),
                         F.when(has_own, F.col("_at")).otherwise(F.col("near")["_above"]).alias("found_in"),
                         (~has_own & F.col("near").isNotNull()).alias("inherited"))

"""Licences of files in a folder tree, with SQL functions only.

Sentences that speak of rights are compared with known licence notices by the cosine of
their TF-IDF vectors, which are kept sparse as one row per token.  The licence in a file
that is named as a licence file holds for its folder.  Files without a notice of their own
inherit the licence of the nearest folder above them.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import ascii_lower, read_table
from starweave.sources.scratch import save_and_reload, splittable

#: Notices by SPDX id, as licences ask files to carry them or as authors shorten them, and the
#: titles and granting sentences by which the full texts are known.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("Artistic-1.0-Perl", "The \"Artistic License\""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-Proprietary", "All rights reserved."),
]
#: Licences whose notices also stand beside those of others, which then count; the weakest first.
YIELDING = ["LicenseRef-Proprietary", "BSD-2-Clause"]
TOKEN = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
SENTENCE_END = r"(?<=[.!?:;])\s+(?=\P{Ll})"
#: A line's end and what stands before the next word, such as comment marks.
LINE_START = r"\r?\n[^\p{L}\p{N}\n]*"
#: A line that names the holder of the rights; the notice may follow it without a blank line.
HOLDER = r"(?i)(^|\n)(copyright\b(?! (?:notice|holder|owner))[^\n]*)\n"
SPEAKS_OF_RIGHTS = r"(?i)licen[cs]e|permission|redistribut|public domain|rights reserved|\bcc0\b"
#: Paths of files that hold the licence of their folder: LICENSE, COPYING.LESSER, LICENSE-2.0.txt and the like.
LICENSE_FILE = (r"(?i)(?:^|/)(?:mit-|un)?(?:licen[cs]e|copying)(?:[-_](?:[^/.]|\.\d)*)?"
                r"(?:\.(?:txt|md|rst|html?|lesser|lib|mit|apache|bsd|l?gpl))?$")


def notice_vectors() -> tuple[list[tuple[str, str, int, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of the notices as rows, the tokens' weights, and the weight of any other token."""
    counts = [Counter(re.findall(TOKEN, text.lower())) for _, text in NOTICES]
    frequency = Counter(t for c in counts for t in c)
    weight = {t: math.log((1 + len(NOTICES)) / (1 + n)) + 1 for t, n in frequency.items()}
    rows = []
    for k, ((licence, _), c) in enumerate(zip(NOTICES, counts)):
        norm = math.sqrt(sum((n * weight[t]) ** 2 for t, n in c.items()))
        rows += [(t, licence, k, n * weight[t] / norm) for t, n in c.items()]
    return rows, weight, math.log(1 + len(NOTICES)) + 1


def sentences_on_rights() -> Column:
    """The sentences and lines of ``text`` that may be notices; null if there are none."""
    lines = F.regexp_replace("text", LINE_START, "\n")
    paragraphs = F.regexp_replace(lines, HOLDER, "$1$2\n\n")
    # A notice may be wrapped over lines, or be one line among others that end without a full stop.
    said = F.array_union(F.split(lines, rf"\n+|{SENTENCE_END}"), F.split(paragraphs, rf"\n\n+|{SENTENCE_END}"))
    return F.when(F.col("text").rlike(SPEAKS_OF_RIGHTS), F.filter(said, lambda s: s.rlike(SPEAKS_OF_RIGHTS)))


def notices(files: DataFrame, least_cosine: float = 0.75) -> DataFrame:
    """The licence notices among the ``sentences`` of each ``_row``: ``_row``, ``license`` and ``similarity``."""
    spark = files.sparkSession
    rows, weight, other = notice_vectors()
    vectors = F.broadcast(spark.createDataFrame(rows, "token string, license string, notice int, part double"))
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "token string, weight double"))
    found = files.select("_row", F.posexplode_outer("sentences").alias("sentence", "said")).where("said is not null")
    tokens = found.select("_row", "sentence", F.explode_outer(
        F.regexp_extract_all(ascii_lower(F.col("said")), F.lit(TOKEN), F.lit(0))).alias("token"))
    counted = tokens.groupBy("_row", "sentence", "token").agg(F.count(F.lit(1)).alias("n"))
    weighed = counted.join(weights, "token", "left").withColumn("part_here", F.col("n") * F.coalesce("weight", F.lit(other)))
    norm = weighed.groupBy("_row", "sentence").agg(F.sqrt(F.sum(F.col("part_here") ** 2)).alias("norm"))
    dots = weighed.join(vectors, "token").groupBy("_row", "sentence", "license", "notice").agg(
        F.sum(F.col("part") * F.col("part_here")).alias("dot"))
    close = dots.join(norm, ["_row", "sentence"]).withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 9))
    best = close.where(F.col("similarity") >= least_cosine).groupBy("_row", "sentence").agg(
        F.max(F.struct("similarity", "license")).alias("best"))
    return best.select("_row", "best.license", "best.similarity")


def common_licenses(known: DataFrame, share: float) -> DataFrame:
    """The ``folder``s whose files agree: at least ``share`` of them, and two or more, have a notice, all of one licence."""
    held = known.where("_folder is not null").groupBy(F.col("_folder").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.count("own").alias("noted"), F.min("own.license").alias("first"),
        F.max("own.license").alias("last"), F.max("own").alias("inherited"))
    return held.where((F.col("noted") >= 2) & (F.col("noted") >= share * F.col("files")) & (F.col("first") == F.col("last"))).select(
        "folder", "inherited")


def scan_licenses(files: DataFrame, path: Column, common_share: float | None = None) -> DataFrame:
    """One row per file: ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``folder``.

    ``origin`` is ``notice`` for a file's own notice (the closest one, if it has several;
    reserved rights count only without a licence beside them) and ``folder`` for a licence
    inherited from ``folder``; both are null without a licence.  Of several licence files in a folder the closest to its notice counts, then
    the last by name.  With ``common_share``, a folder without a licence file has the licence on which
    its files agree (see ``common_licenses``).  Texts and paths may be null; repeated rows each get a row.  Other
    columns of the input are not read.
    """
    # Saved once: texts are searched once, and a row keeps its number whatever order the input comes in.
    rows = save_and_reload(files.select(F.monotonically_increasing_id().alias("_row"), "doc_id", path.alias("path"),
                                        sentences_on_rights().alias("sentences")))
    place = F.array_position(F.lit(YIELDING), F.col("license"))
    standing = F.when(place > 0, place).otherwise(len(YIELDING) + 1).alias("standing")
    own = notices(rows).groupBy("_row").agg(F.max(F.struct(standing, "similarity", "license")).alias("own"))
    placed = rows.select("_row", "doc_id", "path", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("_folder"))
    known = save_and_reload(placed.join(own, "_row", "left"))
    by_folder = known.where(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(F.col("_folder").alias("folder")).agg(
        F.max("own").alias("inherited"))
    if common_share is not None:
        by_folder = by_folder.unionByName(common_licenses(known, common_share).join(by_folder, "folder", "left_anti"))
    folders = known.select("_folder").distinct()
    above = F.transform(F.sequence(F.lit(0), F.size(F.split("_folder", "/"))),
                        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(F.split("_folder", "/"), 1, depth), "/").alias("folder")))
    nearest = folders.select("_folder", F.explode(above).alias("up")).select("_folder", "up.*").join(by_folder, "folder").groupBy(
        "_folder").agg(F.max_by(F.struct("folder", "inherited"), "depth").alias("near"))
    out = known.join(splittable(nearest), "_folder", "left")
    has_own = F.col("own").isNotNull()
    return out.select(
        "doc_id", "path", F.coalesce("own.license", "near.inherited.license").alias("license"),
        F.coalesce("own.similarity", "near.inherited.similarity").alias("similarity"),
        F.when(has_own, "notice").when(F.col("near").isNotNull(), "folder").alias("origin"),
        F.when(~has_own, F.col("near.folder")).alias("folder"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of all documents by their own notices, or by those on which their source agrees.

    Documents are filed by source and language under their ids.  None is named as a licence
    file, so a single notice never speaks for other documents.  Where at least half of the documents
    of a source and language carry a notice, all of one licence, it holds for the others too.
    """
    return scan_licenses(read_table(spark, source_dir, "documents"), F.concat_ws("/", "source", "lang", "doc_id"),
                         common_share=0.5)

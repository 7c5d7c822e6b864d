"""Licence notices and their inheritance on a made-up folder tree."""

from pyspark.sql import functions as F

from starweave.llm.licenses import NOTICES, document_licenses, scan_licenses

FILES = [
    ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain text"), ("a/b/c/y.txt", None), ("a/b/c/y.txt", None),
    ("a/b/z.txt", "Long text. " * 50 + "\nLicensed under CC BY-NC 4.0.\nMore text."), ("d/w.txt", "no licence anywhere near, a license joke"),
    ("a/b/c/d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/e/v.txt", ""),
    ("top.txt", "Licensed under the Apache License, Version 2.0. " + "Filler " * 30_000), (None, "Licensed under CC BY 4.0."), ("ab/u.txt", "x"),
]


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame([(i, p, t, "x") for i, (p, t) in enumerate(FILES)], "doc_id long, path string, text string, license string")
    out = {r.doc_id: (r.license, r.origin, r.folder) for r in scan_licenses(files, F.col("path")).collect()}
    assert out == {
        0: ("MIT", "notice", None), 1: ("MIT", "folder", "a"), 2: ("MIT", "folder", "a"), 3: ("MIT", "folder", "a"),
        4: ("CC-BY-NC-4.0", "notice", None), 5: (None, None, None), 6: ("GPL-3.0", "notice", None), 7: ("GPL-3.0", "folder", "a/b/c/d"),
        8: ("Apache-2.0", "notice", None), 9: ("CC-BY-4.0", "notice", None), 10: (None, None, None)}
    assert scan_licenses(files.limit(0), F.col("path")).count() == 0


def test_every_notice_is_its_own_best_match(spark):
    files = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(NOTICES)], "doc_id long, text string")
    out = {r.doc_id: r.license for r in scan_licenses(files.repartition(7), F.lit("x/y")).collect()}
    assert out == {i: licence for i, (licence, _) in enumerate(NOTICES)}


def test_reserved_rights_are_a_notice_that_yields_to_a_licence(spark):
    files = spark.createDataFrame([
        (0, "a/LICENSE", "Released under the MIT License."), (1, "a/x.txt", "Some text\nAll rights reserved.\nMore text"),
        (2, "a/y.txt", "Copyright 2020 A. Author. All rights reserved.\nLicensed under the Apache License, Version 2.0 only."),
    ], "doc_id long, path string, text string")
    out = {r.doc_id: (r.license, r.origin) for r in scan_licenses(files, F.col("path")).collect()}
    assert out == {0: ("MIT", "notice"), 1: ("LicenseRef-Proprietary", "notice"), 2: ("Apache-2.0", "notice")}


def test_only_licence_files_speak_for_their_folder(spark):
    paths = ["a/17", "a/18", "b/license_check.py", "b/x", "c/LICENSE-2.0.txt", "c/x", "d/COPYING.LESSER", "d/x"]
    files = spark.createDataFrame([(p, None if p[-1] in "x8" else "Released under the MIT License.") for p in paths], "doc_id string, text string")
    out = {r.doc_id: r.origin for r in scan_licenses(files, F.col("doc_id")).collect()}
    assert out == {"a/17": "notice", "a/18": None, "b/license_check.py": "notice", "b/x": None,
                   "c/LICENSE-2.0.txt": "notice", "c/x": "folder", "d/COPYING.LESSER": "notice", "d/x": "folder"}


MIT_FILE = """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
GPL_HEADER = """# Copyright 2020 A. Author
# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{1} either version {2} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
import os
"""
BSD_HEADER = """/*
 * Copyright (c) 2020, A. Author
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
"""
BSD_THIRD = """ * 3. Neither the name of the author nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
"""


def test_wrapped_notices_and_whole_licence_files(spark):
    """The texts are those of the licences; the author is made up for the test."""
    texts = {
        "a/LICENSE": MIT_FILE, "a/x": "plain", "b/crlf": MIT_FILE.replace("\n", "\r\n"),
        "b/gpl3": GPL_HEADER.format(":", ",", 3), "b/gpl2": GPL_HEADER.format(";", ";", 2), "b/bsd2": BSD_HEADER, "b/bsd3": BSD_HEADER + BSD_THIRD}
    files = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    out = {r.doc_id: (r.license, r.origin) for r in scan_licenses(files, F.col("doc_id")).collect()}
    assert out == {
        "a/LICENSE": ("MIT", "notice"), "a/x": ("MIT", "folder"), "b/crlf": ("MIT", "notice"), "b/gpl3": ("GPL-3.0", "notice"),
        "b/gpl2": ("GPL-2.0", "notice"), "b/bsd2": ("BSD-2-Clause", "notice"), "b/bsd3": ("BSD-3-Clause", "notice")}


def test_documents_take_the_licence_on_which_their_source_agrees(spark, tmp_path):
    """The notices and sources are made up for the test."""
    mit, other = "Released under the MIT License.", "Licensed under CC BY 4.0."
    texts = {"one": [mit, mit, "plain", "text"], "mixed": [mit, other, "plain"], "rare": [mit, mit, "a", "b", "c"], "single": [mit, "a"]}
    rows = [(f"{source}{i}", text, source, "en") for source, those in texts.items() for i, text in enumerate(those)]
    spark.createDataFrame(rows, "doc_id string, text string, source string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.license, r.folder) for r in document_licenses(spark, str(tmp_path)).collect() if r.origin == "folder"}
    assert found == {"one2": ("MIT", "one/en"), "one3": ("MIT", "one/en")}

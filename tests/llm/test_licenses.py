"""Tests for license detection. The sample files and their copyright holders are fictional."""

import math
import random
from pathlib import Path

import pytest

from shoptrail.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_full_texts,
)
from shoptrail.llm.licenses import UNKNOWN, scan_licenses
from tests.builders import assert_same_rows
from tests.llm.texts import collect_by_id, generate_words

APACHE_HEADER = """# Copyright 2031 Some Makers. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
print("hello")"""
GPL_HEADER = """/*
 * Gadget is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 2 of the License, or
 * (at your option) any later version.
 */"""


def files(spark, rows):
    rows_with_ids = [
        (doc_id, path, text, "extra") for doc_id, (path, text) in enumerate(rows)
    ]
    return spark.createDataFrame(
        rows_with_ids, "doc_id bigint, path string, text string, license string"
    )


def test_detects_notices_anywhere_in_file(spark):
    cases = {text: license_id for license_id, text in TEMPLATES} | {
        APACHE_HEADER: "Apache-2.0",
        GPL_HEADER: "GPL-2.0",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "some words\n" * 50_000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Copyright 2031 Some Makers. All rights reserved.": ALL_RIGHTS_RESERVED,
        "A driving licence gives you the right to drive in public.": None,
        "": None,
        None: None,
    }
    result = scan_licenses(files(spark, [(None, text) for text in cases]))
    assert collect_by_id(result, "license") == dict(enumerate(cases.values()))


def test_similarity_is_tf_idf_cosine(spark):
    templates = [("A", "rights kept"), ("B", "rights given")]
    result = scan_licenses(
        files(spark, [("f", "Rights kept, kept")]), templates, min_similarity=0
    )
    rare_idf = repeated_tf = 1 + math.log(2)
    # TF-IDF vectors over the terms "rights", "kept", "rights kept" and "kept kept".
    template_vector = [1, rare_idf, rare_idf, 0]
    passage_vector = [1, repeated_tf * rare_idf, rare_idf, 1]
    cosine = (
        math.sumprod(template_vector, passage_vector)
        / math.hypot(*template_vector)
        / math.hypot(*passage_vector)
    )
    assert collect_by_id(result, "license", "similarity") == {
        0: ("A", pytest.approx(cosine))
    }


def test_files_inherit_from_nearest_license_file(spark_without_broadcasts):
    cases = {
        ("app/LICENSE", "Released under the MIT License."): (
            "MIT",
            "license_file",
            "app/LICENSE",
        ),
        ("app/src/deep/main.py", "code"): ("MIT", "inherited", "app/LICENSE"),
        ("app/src/license.py", None): ("MIT", "inherited", "app/LICENSE"),
        ("app/src/own.py", APACHE_HEADER): ("Apache-2.0", "notice", "app/src/own.py"),
        ("app/vendor/COPYING.txt", GPL_HEADER): (
            "GPL-2.0",
            "license_file",
            "app/vendor/COPYING.txt",
        ),
        ("/app//vendor/lib/a.c", "code"): (
            "GPL-2.0",
            "inherited",
            "app/vendor/COPYING.txt",
        ),
        ("app/secret/LICENSE.md", "Ask us first."): (
            UNKNOWN,
            "license_file",
            "app/secret/LICENSE.md",
        ),
        ("app/secret/b.c", "code"): (UNKNOWN, "inherited", "app/secret/LICENSE.md"),
        ("application/c.c", "code"): (None, None, None),
        (None, "code"): (None, None, None),
        ("", ""): (None, None, None),
    }
    files_df = files(spark_without_broadcasts, cases)
    result = scan_licenses(files_df.union(files_df)).select(
        "doc_id", "license", "origin", "license_path"
    )
    assert_same_rows(
        result,
        2 * [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_system_license_files_are_detected_and_inherited(spark):
    license_dir = Path("/usr/share/common-licenses")
    license_by_file = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    license_by_file |= {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    if not all((license_dir / name).exists() for name in license_by_file):
        pytest.skip("this system has no common licence files")
    rows = [
        (
            f"{name}/LICENSE",
            "Gadget, by Some Makers\n\n" + (license_dir / name).read_text(),
        )
        for name in license_by_file
    ]
    rows += [(f"{name}/main.c", "code") for name in license_by_file]
    assert collect_by_id(scan_licenses(files(spark, rows)), "license") == dict(
        enumerate(2 * [*license_by_file.values()])
    )


def test_modified_license_is_not_misclassified_as_cited_or_similar_license(spark):
    full_texts = dict(load_full_texts())
    # These modified license texts are synthetic test data.
    cases = {
        f"{' '.join(text.split())}\n\nIcons:\nReleased under the MIT License.": license_id
        for license_id, text in full_texts.items()
    }
    agpl_text = (
        full_texts["GPL-3.0"]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
        .replace("29 June", "19 November")
    )
    cases[agpl_text] = "AGPL-3.0"
    cases[full_texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")] = (
        "CC-BY-NC-4.0"
    )
    result = scan_licenses(
        files(spark, [(f"{i}/LICENSE", text) for i, text in enumerate(cases)])
    )
    assert collect_by_id(result, "license") == dict(enumerate(cases.values()))


def test_detects_notices_within_long_line(spark):
    words = generate_words(random.Random(1), 400)
    notices = {text: license_id for license_id, text in TEMPLATES} | {
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        " ".join(GPL_HEADER.split()): "GPL-2.0",
        "A driving licence gives you the right to drive in public.": None,
        "The general public has rights, and a warranty is one of them.": None,
    }
    cases = {
        " ".join([*words[:position], notice, *words[position:]]): license_id
        for notice, license_id in notices.items()
        for position in (0, 200, 207, 400)
    } | {"from " * 100 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    result = scan_licenses(files(spark, [(None, text) for text in cases]))
    assert collect_by_id(result, "license") == dict(enumerate(cases.values()))

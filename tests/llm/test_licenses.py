import random
import re

import pytest
from hypothesis import Phase, given, settings, strategies

from tallyhouse.llm import duckdb_sql, jobs
from tallyhouse.llm.license_rules import SIGNATURES, Signature
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.samples import (
    ascii_lower,
    assert_agrees_with_sql,
    to_multiset,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
    "(at your option) any later version": ["gpl-2-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: Frobnicator-1.0": ["other"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "This is not licensed under the GPL. All rights reserved.": ["all-rights-reserved"],
    "not released under the MIT license": ["mit"],
    "Dual: ISC license or MPL 2.0; Tous droits réservés": [
        "all-rights-reserved",
        "isc",
        "mpl-2",
    ],
    "Ich fahre mit dem Zug, send me a cc by mail, the general public": [],
    "thunder the mit licenses, under the mit licenseé": [],
}


def reference_detections(text):
    """Detect licenses by brute force: run every signature, then check all detection pairs for suppression."""
    normalized = f" {' '.join(re.findall(r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', ascii_lower(text)))} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
            signature,
        )
        for rule_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.regex})(?= )", normalized)
    ]

    def suppresses(other, current):
        if (
            other[1] < current[0]
            or current[1] < other[0]
            or other[3].priority < current[3].priority
        ):
            return False
        contains = (
            other[0] <= current[0]
            and current[1] <= other[1]
            and (other[:2] != current[:2] or other[2] < current[2])
        )
        return other[3].priority > current[3].priority or contains

    return sorted(
        (
            *current[:3],
            not current[3].pinned
            and any(suppresses(other, current) for other in detections),
        )
        for current in detections
    )


def test_assigns_most_specific_labels(spark):
    scanned = collect_by_id(scan_licenses(make_documents(spark, list(LICENSE_NOTICES))))
    assert {
        text: scanned[n].labels for n, text in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES
    assert all(
        (row.score > 0) == bool(row.labels) and row.score < 1
        for row in scanned.values()
    )


def test_keyword_prefilter_and_bounded_suppression_match_brute_force(spark):
    phrases = []

    @settings(
        max_examples=3,
        phases=[Phase.generate],
        database=None,
        deadline=None,
        derandomize=True,
    )
    @given(data=strategies.data())
    def generate_phrases(regex, data):
        simplified_regex = regex.replace("[^ ]", "x").replace("(?=", "(?:")
        phrases.append(
            data.draw(strategies.from_regex(simplified_regex, fullmatch=True))
        )

    for signature in SIGNATURES:
        generate_phrases(signature.regex)
    random.Random(1).shuffle(phrases)
    texts = [
        ", ".join(phrases[start : start + 8]) for start in range(0, len(phrases), 8)
    ]
    scanned = collect_by_id(scan_licenses(make_documents(spark, texts)))
    for n, text in enumerate(texts):
        assert [
            (*detection[:3], detection.suppressed)
            for detection in scanned[n].detections
        ] == reference_detections(text)
    assert (
        len(
            {detection.rule for row in scanned.values() for detection in row.detections}
        )
        == len(SIGNATURES)
        > 200
    )


def test_scans_long_text_of_repeated_notices_without_truncation(spark):
    (row,) = scan_licenses(
        make_documents(spark, ["Released under the MIT License.\n" * 5000 + "CC0"])
    ).collect()
    assert [
        detection.first_word for detection in row.detections if detection.pinned
    ] == list(range(1, 25_000, 5))
    assert (row.n_words, row.labels) == (25_001, ["cc0", "mit"])


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, None), (2, ""), (None, "<WTFPL>"), (None, "<WTFPL>")]
        )
    )
    assert to_multiset(scan_licenses(docs), "doc_id", "n_words", "score") == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (None, 1, 0.875): 2,
    }
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(docs, [Signature("any", 0, "no capitals")])


def test_job_matches_reference_sql(spark, samples):
    data_dir = f"{samples}/sf0.001"
    assert_agrees_with_sql(
        jobs.document_licenses(spark, data_dir),
        duckdb_sql.CORE_LICENSE_NOTICES,
        data_dir,
    )

"""Tests for license detection: base phrases, common notices, overlap suppression and keyword prefilters."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nightrate.llm.licenses import (
    Detection,
    LicenseRule,
    LicenseScanner,
    default_rules,
    parse_rules,
    suppress_overlaps,
)
from nightrate.llm.queries import license_notices
from tests.llm.corpus import index_by_id, make_documents, read_texts, write_corpus

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale 4.0": ["cc-by-nc"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "# GNU General Public License as published by\n# the Free Software Foundation; either version 2"
    " of the License, or\n# (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Something-Else": ["other-spdx"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Dual licensed: GPLv3 or the MIT License": ["dual-licensed", "gpl-3.0", "mit"],
    "Copyright (c) 2021. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Sie kam mit dem Zug. The Apache helicopter has a public face and needs a license.": [],
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(default_rules())


def reference_license_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    labels_by_position = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    return {
        "n_words": len(words),
        "n_base": len(labels_by_position),
        "first_word": min(labels_by_position, default=None),
        "last_word": max(labels_by_position, default=None),
        "base_labels": ",".join(sorted(set(labels_by_position.values()))),
    }


def test_base_phrases_are_detected_and_never_suppressed(spark, mixed_corpus, tmp_path):
    edge_cases = [
        "cc cc by-CC_BY\nby",
        "écc by, cc byé, cc\u00a0by",
        "ALL\trights...reserved " * 3,
    ]
    texts = [*read_texts(mixed_corpus).values(), *NOTICES, *edge_cases]
    rows = index_by_id(
        license_notices(spark, write_corpus(tmp_path, make_documents(texts)))
    )
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        labels = rows[doc_id]["labels"].split(",")
        assert row.items() >= reference_license_scan(text).items()
        assert labels == sorted(set(labels)) and {*row["base_labels"].split(",")} <= {
            "",
            *labels,
        }
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_notice_gets_most_specific_label(scanner, notice, labels):
    _, detections = scanner.scan(notice.encode())
    assert [
        detection.label for detection in detections if not detection.is_base
    ] == labels


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    candidates = [
        ("inside", 1, 3, 50),
        ("outer", 0, 4, 50),
        ("same place", 0, 4, 50),
        ("overlapping equal", 3, 6, 50),
        ("long but weak", 5, 20, 10),
        ("freed by that", 10, 12, 5),
    ]
    retained = suppress_overlaps(
        Detection(*candidate, False) for candidate in candidates
    )
    assert [detection.label for detection in retained] == [
        "outer",
        "overlapping equal",
        "freed by that",
    ]


def test_rule_requires_keyword_and_matches_whole_words():
    scanner = LicenseScanner(
        parse_rules("<n> = one|two\n# a comment\nown 50 open,sesame  rule <n>")
    )
    assert scanner.scan(b"rule one") == (2, [])
    assert scanner.scan(b"Sesame: rule ones, RULE-two")[1] == [
        Detection("own", 3, 5, 50, False)
    ]
    with pytest.raises(ValueError, match="priority"):
        LicenseScanner([LicenseRule("own", 101, ("a",), "a")])


@settings(deadline=None, max_examples=600, suppress_health_check=list(HealthCheck))
@given(st.sampled_from(default_rules()), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) & set(match.split(" "))

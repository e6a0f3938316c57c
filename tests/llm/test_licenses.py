import random
import re

import regex

from lakeprep.llm.licenses import CONTEXT_WORDS, RULES, LicenseRule, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License,\n Version 2.0": ["apache-2"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "the GNU Lesser General Public License v3.0": ["lgpl-3"],
    "the GNU General Public License, version 3.": ["gpl-3"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is NOT licensed under the MIT license.": ["no-license"],
    "Either GPLv2 or the BSD 3-Clause License. All rights reserved.": [
        "bsd-3-clause",
        "gpl-2",
        "proprietary",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0 OR ISC": ["apache-2", "isc", "mit"],
    "This work is not in the public domain.": ["no-license"],
    "She studied under MIT professors.": [],
    "© Tous droits réservés": ["proprietary"],
    "Er kam mit dem Zug. The general idea: submit license plates, acc by nc.": [],
}


def collect_license_scan(spark, texts: list, **options) -> list:
    return (
        scan_licenses(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_assigns_most_specific_label_to_each_notice(spark):
    rows = collect_license_scan(spark, list(NOTICES))
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert [row.license_score > 0 for row in rows] == [
        bool(labels) for labels in NOTICES.values()
    ]


def test_every_signature_compiles_and_fits_keyword_context_window():
    assert len({(rule.label, rule.signature) for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        regex.compile(rule.regex)
        before, after = rule.signature.replace("*", "a b c d e f").rsplit("<", 1)
        assert re.match(rf"{rule.keyword}(?![\w?*])", after)
        assert max(before.count(" "), after.count(" ")) <= CONTEXT_WORDS


def test_reports_all_matches_and_resolves_overlaps_by_priority_and_containment(spark):
    rules = [
        LicenseRule("outer", "a <b c"),
        LicenseRule("inner", "<b c"),
        LicenseRule("top", "<c d", 9),
    ]
    rules.append(LicenseRule("twice", "<x x"))
    first, second = collect_license_scan(spark, ["a b c, b c d", "X-x_x"], rules=rules)
    assert [
        (d.label, d.first_word, d.last_word, d.suppressed) for d in first.detections
    ] == [
        ("outer", 0, 2, False),
        ("inner", 1, 2, True),
        ("inner", 3, 4, True),
        ("top", 4, 5, False),
    ]
    assert [(d.first_word, d.suppressed) for d in second.detections] == [
        (0, False),
        (1, False),
    ]


def test_handles_edge_case_texts_and_many_notices(spark):
    texts = [*EDGE_CASE_TEXTS, "cc by nc " * 3000]
    result = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts), "n_words", "scan")
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 8, 60_000, 9000]
    assert [row.licenses for row in rows] == [[]] * 6 + [["cc-by-nc"]]
    assert sum(not detection.suppressed for detection in rows[-1].detections) == 3000
    assert not re.search("Python|Exchange", get_physical_plan(result))
    assert collect_license_scan(spark, []) == []


def test_detections_match_brute_force_with_pairwise_overlap_resolution(spark):
    rng = random.Random(0)
    words = re.findall(r"\w+", " ".join(NOTICES).lower())
    offsets_per_doc = [rng.sample(range(len(words)), 5) for _ in range(25)]
    tokenized_docs = [
        sum((words[offset : offset + rng.randint(2, 12)] for offset in offsets), [])
        for offsets in offsets_per_doc
    ] * 2
    patterns = [regex.compile(rule.regex) for rule in RULES]
    for tokens, row in zip(
        tokenized_docs, collect_license_scan(spark, list(map(" ".join, tokenized_docs)))
    ):
        detections = []
        for offset in range(len(tokens)):
            marked = " ".join(
                [*tokens[:offset], "<" + tokens[offset], *tokens[offset + 1 :]]
            )
            for rule_index, (rule, pattern) in enumerate(zip(RULES, patterns)):
                if match := pattern.search(marked):
                    span = (marked[:boundary].count(" ") for boundary in match.span())
                    detections.append((rule, rule_index, *span))

        def is_suppressed(
            rule: LicenseRule, rule_index: int, first_word: int, last_word: int
        ) -> bool:
            return any(
                other_rule.priority > rule.priority
                and start <= last_word
                and first_word <= end
                for other_rule, _, start, end in detections
            ) or any(
                start <= first_word
                and last_word <= end
                and (
                    (start, end) != (first_word, last_word) or other_index < rule_index
                )
                for other_rule, other_index, start, end in detections
                if other_rule.priority == rule.priority
            )

        expected = [
            (detection[0].signature, *detection[2:], is_suppressed(*detection))
            for detection in detections
        ]
        actual = [
            (d.rule, d.first_word, d.last_word, d.suppressed) for d in row.detections
        ]
        assert actual == expected

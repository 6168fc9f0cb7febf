import random
import re

import pytest

from kilowatch.llm import queries
from kilowatch.llm.scans.licence_texts import FULL_TEXTS, TEMPLATES
from kilowatch.llm.scans.licences import scan_licences
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def dice(*texts):
    normalised = (re.findall(r"[^\W_]+", text.lower()) for text in texts)
    a, b = ({*zip(words, words[1:])} for words in normalised)
    return 2 * len(a & b) / (len(a) + len(b))


def test_licence_report_detects_notices_without_false_positives(
    spark, larger_dir, given_texts
):
    results = collect_by_id(queries.licence_report(spark, larger_dir))
    for doc_id, text in given_texts:
        assert results[doc_id].licenses == sorted(
            NOTICES[line] for line in NOTICES if line in text
        )


def test_detects_each_template_as_comment_block_within_prose(spark):
    comment_blocks = (
        " * " + text.upper().replace("\n", "\n * ") for _, text in TEMPLATES
    )
    rows = [
        (i, f"{prose(i, 30)}\n{text}\n{prose(-i, 30)}")
        for i, text in enumerate(comment_blocks)
    ]
    results = collect_by_id(scan_licences(create_documents_df(spark, rows)))
    assert [results[i][1:3] for i, _ in rows] == [
        (licence, 1.0) for licence, _ in TEMPLATES
    ]


def test_size_pruning_preserves_matches_for_edited_licences(spark):
    rng, rows = random.Random(1), []
    for i, words in enumerate([text.split() for text in FULL_TEXTS.values()] * 6):
        start = rng.randrange(2, len(words) // 2)
        words[start : start + rng.randrange(len(words) // 2 - 2)] = ["Acme", "Limited"]
        rows.append((i, " ".join(words)))
    results = collect_by_id(
        scan_licences(create_documents_df(spark, rows), list(FULL_TEXTS.items()))
    )
    best_scores = [
        max(dice(text, template) for template in FULL_TEXTS.values())
        for _, text in rows
    ]
    assert min(best_scores) < 0.8 < max(best_scores)
    expected = [pytest.approx(score) if score >= 0.8 else None for score in best_scores]
    assert [results[i].dice for i, _ in rows] == expected


def test_handles_edge_case_rows_ties_and_adjacent_licences(spark):
    dual_notice = "Released under the MIT Licence.\nReleased under the ISC License."
    rows = [
        (1, None),
        (2, ""),
        (3, "Under the bridge, all rights of way."),
        (4, dual_notice),
        (4, dual_notice),
    ]
    rows += [(None, prose(1, 50_000) + " All rights reserved. " + prose(2))]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "size license passage match words"
    )
    results = collect_by_id(scan_licences(docs_df))
    assert [results[i][1:] for i in (1, 2, 3)] == [(None, None, [])] * 3
    assert results[4][1:] == ("MIT", 1.0, ["ISC", "MIT"])
    assert results[None].license == "LicenseRef-All-Rights-Reserved"


def test_detects_each_licence_in_concatenated_full_texts(spark):
    rows = [
        (i, separator.join(FULL_TEXTS.values()))
        for i, separator in enumerate([" ", "\n\n---\n"])
    ]
    for row in scan_licences(create_documents_df(spark, rows)).collect():
        assert row.licenses == sorted(FULL_TEXTS)


def test_detects_notice_surrounded_by_common_licence_terms(spark):
    cases = {
        "This software is released under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Under the terms of this software it is released under the ISC License as is": "ISC",
        "It is released under the MIT License or licensed under the GNU GPL v3": "GPL-3.0 MIT",
        "Any copy of this software is licensed under the GNU Lesser General Public License, "
        "version 2.1, without any warranty": "LGPL-2.1",
        "A copy of this work is licensed under the terms of the copyright holder": "",
    }
    results = sorted(
        scan_licences(create_documents_df(spark, enumerate(cases))).collect()
    )
    assert [" ".join(row.licenses) for row in results] == [*cases.values()]
    assert [row.dice for row in results] == [1.0] * 5 + [None]


def test_spdx_identifiers_match_only_known_licences(spark):
    spdx_ids = [*FULL_TEXTS, "Beerware", "Apache-1.1", "EUPL-1.2"]
    tagged_texts = (
        f"// SPDX-License-Identifier: {spdx_id}\n{prose(1)}" for spdx_id in spdx_ids
    )
    results = sorted(
        scan_licences(create_documents_df(spark, enumerate(tagged_texts))).collect()
    )
    assert [row.license for row in results] == [*FULL_TEXTS, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).collect() == []

"""Test license expression parsing and notice detection against known examples and a brute-force search."""

import random
import re
from collections import Counter

import pytest

from kerbstone.llm.license_expressions import evaluate_expression
from kerbstone.llm.license_scan import NOTICE_LABELS, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("MIT", "mit", 0.1),
        ("MIT OR GPL-2.0+ AND AGPL-3.0-only", "mit gpl agpl", 0.1),
        ("(MIT OR GPL-2.0+) AND AGPL-3.0-only", "mit gpl agpl", 0.8),
        ("AGPL-3.0 and MIT or Apache-2.0 */", "agpl mit apache", 0.2),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MPL-2.0", "gpl mpl", 0.5),
        ("CC-BY-NC-SA-4.0 AND GPL-3.0 WITH GCC-exception-3.1", "cc-by-nc gpl", 0.9),
        ("LicenseRef-Own WITH Any-exception", "unknown", 1.0),
        ("BSD-3-Clause.\nAND GPL-2.0", "bsd", 0.1),
        pytest.param("(" * 5000 + "CC0-1.0" + ")" * 5000, "cc0", 0.0, id="deep"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(
    expression, families, restriction
):
    assert evaluate_expression(expression)[:2] == (set(families.split()), restriction)


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "MIT WITH",
        "(a) WITH x",
        "a WITH (x)",
        "a WITH x WITH y",
    ],
)
def test_malformed_expressions_return_none(expression):
    assert evaluate_expression(expression) is None


def test_scan_returns_spans_labels_and_score(spark):
    texts = [
        "é😀 // SPDX-License-Identifier: (MIT OR GPL-3.0) */",
        "the GNU Lesser General\nPublic License",
        "CC BY-NC 4.0",
        "SPDX-License-Identifier: MIT AND",
        "occ by, cc bye, écc by",
    ]
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [
        (
            [texts[row.doc_id][f.start : f.end] for f in row.findings],
            row.labels,
            row.score,
        )
        for row in results
    ] == [
        (["SPDX-License-Identifier: (MIT OR GPL-3.0)"], ["gpl", "mit"], 0.1),
        (
            ["Lesser General\nPublic License", "General\nPublic License"],
            ["gpl", "lgpl"],
            0.5,
        ),
        (["CC BY-NC", "CC BY"], ["cc-by", "cc-by-nc"], 0.9),
        (["SPDX-License-Identifier"], ["unknown"], 1.0),
        ([], [], 0.0),
    ]


def test_scan_finds_all_notice_occurrences(spark):
    rng = random.Random(1)
    parts = [
        "CC",
        "by",
        "cc by",
        "sa",
        "All Rights",
        "reserved",
        "general public",
        "License",
        "tous droits réservés",
    ]
    texts = [
        rng.choice([" ", "-", "_\n", " "]).join(rng.choices(parts, k=30))
        for _ in range(100)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, LONG_TEXT + " cc by"]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (" ".join(words[i : i + n]), i)
            for n in range(1, 5)
            for i in range(len(words) - n + 1)
        )
        expected[
            doc_id,
            len(words),
            frozenset(ngram for ngram in ngrams if ngram[0] in NOTICE_LABELS),
        ] += 1
    results = scan_licenses(documents(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, frozenset(f[:2] for f in row.findings))
            for row in results
        )
        == expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []

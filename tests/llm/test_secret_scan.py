"""Test credential linking against hand-computed examples and a brute-force pairwise comparison of matches."""

import random
import re
from collections import Counter

from kerbstone.llm.secret_scan import DETECTION_RULES, redact_secrets, scan_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SNIPPETS = [
    *(
        f'token = "{HEX}"',
        AWS_ACCESS_KEY,
        "PASSWORD:hunter22",
        "token:token: abcdefg",
        "pwd=abc",
        "user=ann",
        "host: db1",
    ),
    *(
        "db://ann:s3@example.com/x",
        "ann@example.com",
        "10.0.0.1:5432",
        "aB3aB3aB3aB3aB3aB3aB3x",
        HEX[:23],
        AWS_ACCESS_KEY[:19],
    ),
    *("\n\n", "\n[other]\n", "😀é", "word " * 5, "x" * 29),
]


def brute_force_secret_spans(text, max_distance):
    section_breaks = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(?:\n|\[[^\]\n]*\])", text)
    ]
    candidates = [
        (*match.span(1), rule)
        for rule in DETECTION_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    candidates = [
        (start, end, rule)
        for start, end, rule in candidates
        if rule.strong
        or not any(
            r.strong and r.role == rule.role and s < end and start < e
            for s, e, r in candidates
        )
    ]
    spans = []
    for start, end, rule in sorted(candidates, key=lambda candidate: candidate[0]):
        linked = any(
            (other_rule.role == "secret") != (rule.role == "secret")
            and max(start - other_end, other_start - end) <= max_distance
            and not any(
                min(start, other_start) < pos <= max(start, other_start)
                for pos in section_breaks
            )
            for other_start, other_end, other_rule in candidates
        )
        if linked or rule.strong:
            spans.append((rule.kind, start, end, linked))
    return tuple(spans)


def test_spans_match_known_examples_and_brute_force(spark):
    examples = {
        "user=ann host=db1": (),
        "pwd=abc": (),
        "user=ann\n\npwd=abc": (),
        "user=ann" + " " * 27 + "pwd=abc": (),
        "user=ann"
        + " " * 26
        + "pwd=abc": (("user", 5, 8, True), ("short_secret", 38, 41, True)),
        f"😀 token={HEX}": (("assign", 8, 40, False), ("hex", 8, 40, False)),
    }
    assert {text: brute_force_secret_spans(text, 30) for text in examples} == examples

    rng = random.Random(1)
    random_texts = [
        rng.choice(" \n").join(rng.choices(SNIPPETS, k=rng.randint(1, 12)))
        for _ in range(300)
    ]
    texts = [
        *examples,
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"{LONG_TEXT} {AWS_ACCESS_KEY}",
        "a" * 200_000,
        "user=ann pwd=abc " * 300,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (4, texts[5]), (None, texts[4])]
    scanned = scan_secrets(documents(spark, rows), reach=30).collect()
    actual = Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in scanned)
    assert actual == Counter(
        (doc_id, brute_force_secret_spans(text or "", 30)) for doc_id, text in rows
    )


def test_redaction_masks_only_secret_spans(spark):
    expected = {
        f'é😀 token = "{HEX}" stays': 'é😀 token = "#" stays',
        f"{AWS_ACCESS_KEY} and {HEX}": "# and #",
        "see db://ann:s3@example.com/x now": "see # now",
        HEX: "#",
        "a -----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,X\n\nbm8=\n-----END RSA PRIVATE KEY----- b": "a # b",
        "write to ann@example.com": "write to ann@example.com",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = documents(spark, [*enumerate(expected), (3, HEX)])
    redacted = redact_secrets(docs, mask="#")
    assert redacted.columns == docs.columns
    assert Counter(row[:3] for row in redacted.collect()) == Counter(
        (*row, "extra") for row in [*enumerate(expected.values()), (3, "#")]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []

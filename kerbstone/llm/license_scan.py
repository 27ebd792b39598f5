"""Find license notices and SPDX tags in a single Aho-Corasick pass over each text's words."""

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbstone.llm.batches import NON_ALPHANUMERIC, limit_batch_size
from kerbstone.llm.frames import texts
from kerbstone.llm.license_expressions import (
    RESTRICTION_SCORES,
    LicenseTerms,
    evaluate_expression,
)

# Maps each license notice phrase, written as lowercase words, to its license family.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
)
_WORD_PATTERN = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_FINDING_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Scan the full text of each row without a shuffle, returning `(doc_id, n_words, findings, labels, score)`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    `findings` lists every match of a notice or the SPDX tag, with its `phrase`, the zero-based index
    of its first `word`, `start` and `end` offsets in code points, `labels` and `restriction`.
    A tag's span includes its expression, and a malformed expression is labelled `unknown`. A notice
    nested in a longer finding, like "general public license" after "lesser", has a null restriction.
    `labels` are distinct and sorted. `score` is the maximum restriction, or 0 if there are no findings.

    Null text is treated as empty. Duplicate rows each get a result, IDs may be null, and other columns are ignored.
    """
    scanned = texts(docs).mapInArrow(
        partial(_scan, notices=dict(notices)), from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
    score = coalesce(array_max("findings.restriction"), lit(0.0))
    return scanned.withColumns(
        {"labels": extract_labels(col("findings")), "score": score}
    )


def extract_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels of `findings`."""
    return sort_array(array_distinct(flatten(findings["labels"])))


def _scan(
    batches: Iterator[pa.RecordBatch], notices: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    # The automaton treats each UTF-8 byte as a character. Pad phrases with spaces to match whole words only.
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    for batch in limit_batch_size(batches, "text"):
        word_counts, findings = [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            words = text.lower().translate(_NON_ALPHANUMERIC_TO_SPACE).split()
            hits = list(
                _match_phrases(
                    automaton, b" ".join([b"", *words, b""]).decode("latin-1")
                )
            )
            word_counts.append(len(words))
            findings.append(
                list(_build_findings(text.decode(), hits, notices)) if hits else []
            )
        yield pa.record_batch(
            [batch["doc_id"], word_counts, findings], schema=_SCAN_RESULT_SCHEMA
        )


def _match_phrases(
    automaton: ahocorasick.Automaton, normalized_text: str
) -> Iterator[tuple[int, int, str]]:
    """Yield the first word index, last word index and phrase of each match."""
    word_count, prev_end = 0, 0
    for end, phrase in automaton.iter(normalized_text):
        word_count = word_count + normalized_text.count(" ", prev_end, end)
        prev_end = end
        yield word_count - 1 - phrase.count(" "), word_count - 1, phrase


def _build_findings(
    text: str, hits: list[tuple[int, int, str]], notices: dict[str, str]
) -> Iterator[dict]:
    boundary_indices = {index for first, last, _ in hits for index in (first, last)}
    word_spans = {
        index: match.span()
        for index, match in enumerate(_WORD_PATTERN.finditer(text))
        if index in boundary_indices
    }
    max_end = 0
    for first, last, phrase in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        start = word_spans[first][0]
        end = word_spans[last][1]
        if phrase != SPDX_TAG:
            terms = LicenseTerms(
                {notices[phrase]},
                RESTRICTION_SCORES.get(notices[phrase], RESTRICTION_SCORES["unknown"]),
                end,
            )
        elif end <= max_end or not (
            terms := evaluate_expression(
                text, _TAG_SEPARATOR_PATTERN.match(text, end).end()
            )
        ):
            terms = LicenseTerms({"unknown"}, RESTRICTION_SCORES["unknown"], end)
        yield {
            "phrase": phrase,
            "word": first,
            "start": start,
            "end": terms.end,
            "labels": sorted(terms.families),
            "restriction": terms.restriction if terms.end > max_end else None,
        }
        max_end = max(max_end, terms.end)

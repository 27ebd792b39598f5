"""Detect credentials, including multi-part credentials, using only DataFrame operations.

A username, host or random-looking word is weak evidence on its own. Such weak matches are reported
only when a complementary match is nearby in the same scope: an identifier or endpoint needs a
secret, and a secret needs either of those. Blank lines and `[section]` headings delimit scopes.
"""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbstone.functions.binding import bind_once
from kerbstone.llm.frames import text_or_empty
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import delete_materialized, materialize

DEFAULT_MAX_DISTANCE = 200


class DetectionRule(NamedTuple):
    """A regex rule with leftmost, non-overlapping matches. The span is group 1, which must end the match."""

    kind: str
    role: str
    strong: bool
    pattern: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]++)"
_MIXED_CHARS_LOOKAHEAD = (
    r"(?=[\w+/-]{20})(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])"
)
_KEY_LABEL_PATTERN = "[A-Z ]{0,30}PRIVATE KEY-----"
_KEY_BLOCK_PATTERN = rf"(-----BEGIN {_KEY_LABEL_PATTERN}(?:[\w+/=:,\s\\]++|-(?!----))*+(?:-----END {_KEY_LABEL_PATTERN})?)"

# Rule order breaks ties between spans with the same start offset.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        "secret",
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE}",
        6,
    ),
    DetectionRule("access", "identifier", True, r"(AKIA[A-Z0-9]{16,})"),
    DetectionRule("hex", "secret", True, r"([0-9a-f]{24,})"),
    DetectionRule("private_key", "secret", True, _KEY_BLOCK_PATTERN),
    DetectionRule("url_password", "secret", True, r"://[^\s:/@]*+:([^\s/@]++)(?=@)"),
    DetectionRule(
        "short_secret",
        "secret",
        False,
        rf"(?i)(?:pass(?:word|wd)?|pwd|secret|token|key){_ASSIGNMENT_PATTERN}{_VALUE}",
        3,
    ),
    DetectionRule(
        "random_word",
        "secret",
        False,
        rf"(?<![\w+/-]){_MIXED_CHARS_LOOKAHEAD}([\w+/-]++=?=?)",
    ),
    DetectionRule(
        "user",
        "identifier",
        False,
        rf"(?i)(?:user(?:name)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}([\w.@+-]++)",
    ),
    DetectionRule(
        "email",
        "identifier",
        False,
        r"(?<![\w.+-])([\w.+-]++@[\w-]++(?:\.[\w-]++){1,10})",
    ),
    DetectionRule(
        "url", "endpoint", False, r"""(?<![\w+.-])([A-Za-z][\w+.-]*+://[^\s"'<>]++)"""
    ),
    DetectionRule(
        "host",
        "endpoint",
        False,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:/-]++)",
    ),
    DetectionRule(
        "address",
        "endpoint",
        False,
        r"(?<![0-9.])((?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?)(?![0-9])",
    ),
)
_SCOPE_BREAK_RULE = DetectionRule(
    "scope_break", "break", False, r"(\n[ \t\r]*+(?:\n|\[[^\]\n]*+\]))"
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"


def scan_secrets(
    docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE, whole_assignments: bool = False
) -> DataFrame:
    """Scan `docs` for credentials and return `(doc_id, spans)` for every row.

    `spans` holds `(kind, start, end, linked)` structs sorted by start. Offsets are 0-based code points
    with an exclusive end. `linked` is true if a complementary match is within `reach` characters in
    the same scope. Weak matches that overlap a strong span with the same role are dropped.

    An `assign` span covers the assigned value, or extends back to the keyword if `whole_assignments`
    is set. In both cases, links and overlaps are computed from the value alone.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows are
    preserved, `doc_id` may be null or non-unique, and other columns are ignored.
    """
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return _with_spans(docs, ["doc_id"], reach, whole_assignments).select(
        "row.doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Replace each span found by `scan_secrets` with `mask`, merging overlapping spans.

    All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    text = when(isnull("spans"), col("row.text")).otherwise(
        _mask_spans(col("row.text"), col("spans"), mask)
    )
    return (
        _with_spans(docs, ["*"], reach)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, columns: list[str], reach: int, whole_assignments: bool = False
) -> DataFrame:
    """Return each row's `columns` in a `row` struct, joined to its `spans` (null if there are none)."""
    doc_key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )
    candidates = materialize(
        _parts(docs.select(doc_key, text_or_empty().alias("text"))), "credential-parts"
    )
    spans_df = materialize(
        _select_reported_spans(candidates, reach, whole_assignments), "credentials"
    )
    delete_materialized(candidates)
    return skew_safe_join(
        docs.select(doc_key, struct(*columns).alias("row")), spans_df, "doc", "left"
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Return candidate matches as `(doc, scope, rule, match_start, start, end)`; `rule` indexes `DETECTION_RULES`."""
    # Every finding requires a strong match or a secret, so filter out texts with neither up front.
    prefilter_rules = [
        rule for rule in DETECTION_RULES if rule.strong or rule.role == "secret"
    ]
    candidate_docs = docs.filter(
        functools.reduce(
            operator.or_, (col("text").rlike(rule.pattern) for rule in prefilter_rules)
        )
    )
    matches = concat(
        *(
            _match_rule(rule_index, rule)
            for rule_index, rule in enumerate((*DETECTION_RULES, _SCOPE_BREAK_RULE))
        )
    )
    matches = (
        candidate_docs.select("doc", inline(matches)).distinct().repartition("doc")
    )

    rule_window = (
        Window.partitionBy("doc", "rule")
        .orderBy("match")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches.withColumn(
        "end", F.sum("advance").over(rule_window)
    ).withColumn("start", expr("end - length"))
    is_scope_break = col("rule") == len(DETECTION_RULES)
    scoped_df = offsets_df.withColumn(
        "scope",
        count_if(is_scope_break).over(Window.partitionBy("doc").orderBy("start")),
    )
    valid_df = scoped_df.filter(col("length") >= _get_rule_field("min_length"))
    return valid_df.selectExpr(
        "doc", "scope", "rule", "end - match_length AS match_start", "start", "end"
    )


def _match_rule(rule_index: int, rule: DetectionRule) -> Column:
    """Return a struct per match with `match_length`, span `length` and `advance` from the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("span"),
    )
    return transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, index: struct(
            lit(rule_index).alias("rule"),
            index.alias("match"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("match_length"),
            length(segment["span"]).alias("length"),
        ),
    )


def _get_rule_field(field: str) -> Column:
    """Look up `field` of the rule indexed by the `rule` column. Returns null for a scope break."""
    return get(lit([getattr(rule, field) for rule in DETECTION_RULES]), "rule")


def _select_reported_spans(
    candidates: DataFrame, reach: int, whole_assignments: bool
) -> DataFrame:
    """Return `(doc, spans)` for strong matches and for weak matches with a complementary match within `reach`.

    The range join uses bins of `reach` characters. A match's search range is wider than a bin, so it
    covers one edge of every bin it overlaps, and only that bin's minimum start and maximum end need
    checking. Each match therefore joins to at most one row per bin, however dense the scope is.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach))).alias("bin")

    start, end = col("start"), col("end")
    candidates = _drop_redundant_weak_matches(candidates).withColumn(
        "is_secret", _get_rule_field("role") == "secret"
    )
    complement_bounds = (
        candidates.select(
            "doc",
            "scope",
            (~col("is_secret")).alias("is_secret"),
            explode_bins(start, end),
            start,
            end,
        )
        .groupBy("doc", "scope", "is_secret", "bin")
        .agg(F.min(start).alias("first_start"), F.max(end).alias("last_end"))
    )
    is_nearby = (col("first_start") <= end + reach) & (col("last_end") >= start - reach)
    reported_df = (
        force_shuffle_join(
            candidates.select("*", explode_bins(start - reach, end + reach))
        )
        .join(complement_bounds, ["doc", "scope", "is_secret", "bin"], "left")
        .groupBy("doc", "rule", "match_start", "start", "end")
        .agg((count_if(is_nearby) > 0).alias("linked"))
        .filter(col("linked") | _get_rule_field("strong"))
    )
    if whole_assignments:
        is_assignment = _get_rule_field("kind") == "assign"
        reported_df = reported_df.withColumn(
            "start", when(is_assignment, col("match_start")).otherwise(start)
        )
    span = struct(_get_rule_field("kind").alias("kind"), start, end, "linked").alias(
        "span"
    )
    sorted_spans = sort_array(collect_list(struct(start, "rule", span)))
    return reported_df.groupBy("doc").agg(sorted_spans["span"].alias("spans"))


def _drop_redundant_weak_matches(candidates: DataFrame) -> DataFrame:
    """Drop weak matches that overlap a strong match with the same role, since they duplicate that finding."""
    forward_window = Window.partitionBy("doc", _get_rule_field("role")).orderBy(
        "start", "rule"
    )
    is_strong = _get_rule_field("strong")
    max_strong_end = F.max(when(is_strong, col("end"))).over(
        forward_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    reverse_window = forward_window.orderBy(desc("start"), desc("rule")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    next_strong_start = F.min(when(is_strong, col("start"))).over(reverse_window)
    overlaps = coalesce(
        (max_strong_end > col("start")) | (next_strong_start < col("end")), lit(False)
    )
    return (
        candidates.withColumn("echo", ~is_strong & overlaps)
        .filter(~col("echo"))
        .drop("echo")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` in `text` with `mask`.

    With starts and ends sorted independently, each unmasked segment runs from an end to the next start.
    """

    def build_masked_text(inputs: Column) -> Column:
        segments = arrays_zip(
            array_prepend(inputs["ends"], 0).alias("first"),
            array_append(inputs["starts"], size(inputs["characters"])).alias("stop"),
        )
        unmasked_segments = F.filter(
            segments,
            lambda s, index: (s["stop"] > s["first"]) | index.isin(0, size(spans)),
        )
        unmasked_chars = transform(
            unmasked_segments,
            lambda s: F.slice(
                inputs["characters"], s["first"] + 1, s["stop"] - s["first"]
            ),
        )
        return array_join(
            transform(unmasked_chars, lambda characters: array_join(characters, "")),
            mask,
        )

    boundaries = [
        sort_array(spans[field]).cast("array<int>").alias(f"{field}s")
        for field in ("start", "end")
    ]
    return bind_once(
        struct(split(text, "").alias("characters"), *boundaries), build_masked_text
    )

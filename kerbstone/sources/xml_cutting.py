"""Split XML files into one string per element, in parallel and without parsing them.

Spark's XML reader assigns a whole file to one task and drops everything after a malformed element.
This module groups a file's lines into blocks by line number and splits each block at its start tags.
Only the first and last fragments of a block are shuffled again, to be merged with those of adjacent
blocks. No task holds a whole file, lines may arrive in any order, and a malformed element does not
affect other elements.

Every `lines` parameter also accepts the output of `read_markup`. Longer expressions are written as
SQL strings, which need one JVM call instead of several per operator.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from kerbstone.operators.ordering import with_running_total
from kerbstone.schemas import ELEMENT_KINDS

# A block spans 2**12 line numbers, a zone 2**17 blocks and a parent zone 2**17 zones. That leaves at
# most 2**18 parent zones per file, so group sizes are bounded at every level for any line number spacing.
BLOCK_BITS = 12
ZONE_BITS = 17
_MIN_BLOCK_ID = -(2**63)

_WHITESPACE = " \t\r\n"
OSM_END_TAG = "</osm>"
# Matches a start tag that is neither self-closing nor directly followed by its end tag.
_TAG_WITH_CHILDREN_PATTERN = (
    r"""\Atag(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?<!/)>(?![^<]*+</)"""
)


def split_records(lines: DataFrame, kinds: Sequence[str] = ELEMENT_KINDS) -> DataFrame:
    """Return one `(doc, kind, xml_text)` row per node, way or relation in `kinds`, including malformed ones.

    A record extends from its start tag to the next record, `</osm>` or the end of the file.
    """
    inner_fragments, boundary_fragments = _split_at_start_tags(
        lines, ELEMENT_KINDS, wanted=_validate_kinds(kinds)
    )
    return _fragments_to_records(inner_fragments.unionByName(boundary_fragments), kinds)


def split_numbered_records(
    lines: DataFrame, kinds: Sequence[str] = ELEMENT_KINDS
) -> DataFrame:
    """Like `split_records`, but add `record_no`, the 1-based position among the file's records of all kinds."""
    inner_fragments, boundary_fragments = _split_at_start_tags(
        lines, ELEMENT_KINDS, wanted=ELEMENT_KINDS
    )
    # If `block` were nullable, each join in the running total would add a null filter and so recompute
    # the boundary merge and the counts.
    block = coalesce("block", lit(_MIN_BLOCK_ID)).alias("block")
    # The last record of every block is a boundary fragment, and its `place` equals the block's record count.
    block_counts = boundary_fragments.groupBy("doc", block).agg(
        F.max("place").alias("records")
    )
    running_totals = with_running_total(
        block_counts,
        "records",
        "records_so_far",
        ["doc"],
        "block",
        bucket_bits=ZONE_BITS,
    )
    # Join before the union so the inner fragments keep their existing partitioning by block.
    fragments = inner_fragments.join(
        running_totals, ["block", "doc"], "left"
    ).unionByName(boundary_fragments.join(running_totals, ["block", "doc"], "left"))
    return _fragments_to_records(
        fragments,
        _validate_kinds(kinds),
        "records_so_far - records + place AS record_no",
    )


def split_tags(lines: DataFrame) -> DataFrame:
    """Return one `(doc, xml_text)` row per `<tag>` under any parent, even if malformed. The text may extend past the tag."""
    inner_fragments, boundary_fragments = _split_at_start_tags(
        lines, (*ELEMENT_KINDS, "changeset"), wanted=["tag"], with_head=True
    )
    return _extract_tags(inner_fragments.unionByName(boundary_fragments))


def split_records_and_tags(
    lines: DataFrame, kinds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `split_records` and `split_tags`, sharing one scan and shuffle in a query that uses both."""
    inner_fragments, boundary_fragments = _split_at_start_tags(
        lines, ELEMENT_KINDS, wanted=ELEMENT_KINDS, with_head=True
    )
    fragments = inner_fragments.unionByName(boundary_fragments)
    return _fragments_to_records(
        fragments.filter(col("place") > 0), _validate_kinds(kinds)
    ), _extract_tags(fragments)


def may_contain_key(key: str | None) -> Column:
    """Build a pre-parse filter that is false only if `xml_text` cannot contain `key`, even as character references."""
    if key is None or not re.fullmatch(r"[\w:.-]+", key):
        return lit(True)
    return col("xml_text").contains(key) | col("xml_text").contains("&#")


def find_complete_files(lines: DataFrame) -> DataFrame:
    """Return the `doc` of each file that contains the `</osm>` end tag."""
    return (
        _normalize_lines(lines)[0]
        .filter(col("line").contains(OSM_END_TAG))
        .select("doc")
        .distinct()
    )


def _normalize_lines(lines: DataFrame) -> tuple[DataFrame, str]:
    """Return the input with its text in the `line` column, and the separator for concatenating its rows."""
    return (
        (lines.withColumnRenamed("fragment", "line"), "")
        if "fragment" in lines.columns
        else (lines, "\n")
    )


def _validate_kinds(kinds: Sequence[str]) -> Sequence[str]:
    if not kinds or not set(kinds) <= set(ELEMENT_KINDS):
        raise ValueError(f"kinds must be some of {ELEMENT_KINDS}, not {kinds!r}")
    return kinds


def _prune_unwanted_elements(
    lines: DataFrame, wanted: Sequence[str], unwanted: Sequence[str]
) -> DataFrame:
    """Reduce shuffle size by replacing each line that starts only unwanted elements with a bare start tag."""
    contains_wanted = " OR ".join(f"contains(line, '<{name}')" for name in wanted)
    contains_unwanted = " OR ".join(f"contains(line, '<{name} ')" for name in unwanted)
    starts_with_unwanted = rf"line RLIKE r'\A[ \t]*<(?:{'|'.join(unwanted)}) '"
    is_prunable = (
        f"({contains_unwanted}) AND NOT ({contains_wanted}) AND {starts_with_unwanted}"
    )
    return lines.withColumn("line", expr(f"IF({is_prunable}, '<{unwanted[0]} ', line)"))


def _split_at_start_tags(
    lines: DataFrame,
    names: Sequence[str],
    wanted: Sequence[str],
    with_head: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split at the start tags of `names`, returning the fragments inside a block and those merged across blocks.

    Both results have `doc`, `block`, `place` (the 1-based position within the block) and `text` (without
    the opening `<`). Elements not in `wanted` may be corrupted or missing. Text before a file's first
    start tag is dropped unless `with_head` is set, in which case its `place` is 0.
    """
    # Both results reuse one shuffle only if their scans are identical. Filter nulls up front so that
    # a downstream join cannot push this filter into just one of them.
    lines, separator = _normalize_lines(lines.filter("doc IS NOT NULL"))
    name_pattern = f"(?:{'|'.join(names)})"
    pruned_lines_pattern = ""
    if unwanted := [name for name in names if name not in wanted]:
        # Match consecutive pruned lines as part of the delimiter, so they do not each produce a fragment.
        lines = _prune_unwanted_elements(lines, wanted, unwanted)
        pruned_lines_pattern = f"(?:{unwanted[0]} {separator}<)*"
    start_tag_pattern = f"<{pruned_lines_pattern}(?={name_pattern}[{_WHITESPACE}/>])"
    block_text = f"array_join(sort_array(collect_list(struct(line_no, line))).line, '{separator}')"
    blocks = lines.groupBy(
        expr(f"shiftright(line_no, {BLOCK_BITS}) AS block"), "doc"
    ).agg(
        expr(f"split('{separator}' || {block_text}, '{start_tag_pattern}') AS pieces")
    )
    inner_fragments = blocks.selectExpr(
        "doc", "block", "posexplode(slice(pieces, 2, greatest(size(pieces) - 2, 0)))"
    )
    boundary_fragments = blocks.selectExpr(
        "*", "explode(array_distinct(array(0, size(pieces) - 1))) AS place"
    )
    return (
        inner_fragments.selectExpr("doc", "block", "pos + 1 AS place", "col AS text"),
        _merge_across_blocks(
            boundary_fragments.selectExpr(
                "doc", "block", "place", "get(pieces, place) AS text"
            ),
            name_pattern,
            start_tag_pattern,
            with_head,
        ),
    )


def _merge_across_blocks(
    boundary_fragments: DataFrame, name: str, start_tag_pattern: str, with_head: bool
) -> DataFrame:
    """Append the leading fragment of each block (`place` 0) to the last fragment that started before it.

    Fragments between a zone's first and last start tags are merged within that zone. The remainder, about
    one record per zone, is merged in the parent zone or, failing that, at file level (null `zone`).
    """
    position = "struct(block, place)"
    zone_window = "PARTITION BY doc, zone"
    start_position = f"IF(place > 0, {position}, NULL)"
    running_window = f"{zone_window} ORDER BY block, place ROWS UNBOUNDED PRECEDING"
    is_within_zone = f"{position} >= min({start_position}) OVER ({zone_window}) AND {position} < max({start_position}) OVER ({zone_window})"
    # A block may end in a bare `<node`, which is a start tag only if another line follows. The merged
    # text is therefore split again, and text before a file's first known start tag is kept from that fragment on.
    may_start_element = rf"place > 0 OR text RLIKE r'<{name}\z'"
    grouped_fragments = (
        boundary_fragments.withColumn(
            "zone", expr(f"2 * shiftright(block, {ZONE_BITS})")
        )
        .withColumn(
            "zone",
            expr(
                f"IF({is_within_zone}, zone, 2 * shiftright(block, {2 * ZONE_BITS}) + 1)"
            ),
        )
        .withColumn("zone", expr(f"IF({is_within_zone}, zone, NULL)"))
        .selectExpr(
            "*",
            f"max({start_position}) OVER ({running_window}) AS owner",
            f"max({may_start_element}) OVER ({running_window}) AS started",
        )
        .filter(f"started OR {with_head}")
        .groupBy("doc", "zone", "owner")
        .agg(expr("sort_array(collect_list(struct(block, place, text))) AS parts"))
    )
    return (
        grouped_fragments.selectExpr(
            "doc",
            "parts",
            f"posexplode(split(array_join(parts.text, ''), '{start_tag_pattern}'))",
        )
        .selectExpr(
            "doc",
            "parts[0].block AS block",
            "parts[0].place + pos AS place",
            "col AS text",
        )
        .filter(f"place > 0 OR {with_head}")
    )


def _fragments_to_records(
    fragments: DataFrame, kinds: Sequence[str], *extra_exprs: str
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN startswith(text, '{kind}') THEN '{kind}'" for kind in kinds
    )
    xml_text = f"'<' || trim(TRAILING '{_WHITESPACE}' FROM substring_index(text, '{OSM_END_TAG}', 1)) AS xml_text"
    return fragments.selectExpr(
        "doc", *extra_exprs, f"CASE {when_clauses} END AS kind", xml_text
    ).filter("kind IS NOT NULL")


def _extract_tags(parents: DataFrame) -> DataFrame:
    """Extract each `<tag>` up to the next one, or up to the end of its parent's text if it has children."""
    split_expr = f"split(text, '<(?=tag[{_WHITESPACE}/>])') AS pieces"
    tags = (
        parents.filter("contains(text, '<tag')")
        .selectExpr("doc", split_expr, "contains(text, '</tag') AS has_end_tag")
        .selectExpr("*", "posexplode_outer(pieces) AS (pos, piece)")
        .filter("pos > 0")
    )
    remaining_text = expr("array_join(slice(pieces, pos + 1, size(pieces)), '<')")
    tag_text = when(
        col("has_end_tag") & col("piece").rlike(_TAG_WITH_CHILDREN_PATTERN),
        remaining_text,
    ).otherwise(col("piece"))
    return tags.select("doc", concat(lit("<"), tag_text).alias("xml_text"))

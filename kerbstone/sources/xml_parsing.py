"""Parse map XML into typed nodes, ways, relations and tags.

Schemas are explicit because schema inference would read the value `007` as a number and a single
child as a struct instead of an array.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_xml,
    get,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from kerbstone import schemas
from kerbstone.functions.binding import bind_once
from kerbstone.functions.parsing import parse_double, parse_int, parse_iso_time
from kerbstone.schemas import ELEMENT_COLUMNS, ELEMENT_KINDS
from kerbstone.sources import plain_markup
from kerbstone.sources.xml_cutting import split_records, split_tags, may_contain_key

_SINGLE_TAG_SCHEMA = "struct<_k: string, _v: string, _corrupt: string>"
_ELEMENT_FIELDS = (
    "_id: string, _version: string, _timestamp: string, _changeset: string, _uid: string, _lat: string, _lon: string, "
    "nd: array<struct<_ref: string>>, member: array<struct<_type: string, _ref: string, _role: string>>, "
    "tag: array<struct<_k: string, _v: string>>"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
}

# `from_xml` stops reading at the end of the root element. Wrapping the text in an envelope element
# exposes any other content: additional elements (`xs_any`) and text outside the root (`_VALUE`).
_ENVELOPE_TAG = "kerbstone-envelope"
_ENVELOPE_EXTRA_FIELDS = (
    "xs_any array<string>, _VALUE array<string>, _opened string, _corrupt string"
)
_ENVELOPE_SCHEMA = ", ".join(
    [
        *(f"{kind} array<struct<{_ELEMENT_FIELDS}>>" for kind in ELEMENT_KINDS),
        _ENVELOPE_EXTRA_FIELDS,
    ]
)
_PROLOG_PATTERN = r"\A\uFEFF?((?:<\?xml\s[^>]*>)?(?:\s*<!DOCTYPE[^>\[]*>)?)"
# Group 2 matches an uppercase letter in a name; group 1 skips values, character references and keywords.
_UPPERCASE_IN_NAME_PATTERN = (
    r"""("[^"<]*"|'[^'<]*'|&#x\w+|<!\[CDATA|<!DOCTYPE[^>]*|<\?\w*)|([A-Z])"""
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse `xml_text` and add the element's typed fields to each row of `records`.

    `parsed_kind` is the root element name, or null if the text is not exactly one well-formed node, way
    or relation. The other new columns match the map tables. Missing or unparseable attributes are null,
    and array columns with no entries are empty arrays.
    """
    return _with_struct_fields(records, _parse_envelope()).select(
        *records.columns, _root_name(), *_typed_fields()
    )


def is_parsed() -> Column:
    """Check whether `parse_records` successfully parsed the row."""
    return isnotnull("parsed_kind")


def is_well_formed_xml() -> Column:
    """Check whether `xml_text` is a well-formed document, regardless of its root element name."""

    def has_single_root(envelope: Column) -> Column:
        return (
            (array_size(envelope["xs_any"]) == 1)
            & envelope["_VALUE"].isNull()
            & envelope["_corrupt"].isNull()
        )

    return plain_markup.is_plain_element() | bind_once(
        from_xml(_wrap_in_envelope(), _ENVELOPE_EXTRA_FIELDS, _XML_OPTIONS),
        has_single_root,
    )


def select_elements(parsed_records: DataFrame, kind: str) -> DataFrame:
    """Filter the output of `parse_records` to one `kind` and select the columns of its map table."""
    return parsed_records.filter(col("parsed_kind") == kind).select(
        *ELEMENT_COLUMNS[kind]
    )


def scan_elements(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the well-formed nodes, ways or relations from XML lines. Duplicates are kept."""
    return select_elements(parse_records(split_records(lines, [kind])), kind)


def scan_tags(lines: DataFrame, key: str | None = None) -> DataFrame:
    """Return one `(doc, k, v)` row per well-formed tag, even under a malformed parent, optionally filtered by `key`."""
    tags = parse_tags(split_tags(lines).filter(may_contain_key(key)))
    return tags if key is None else tags.filter(col("k") == key)


def parse_tags(raw_tags: DataFrame) -> DataFrame:
    """Return `(doc, k, v)` for each row from `split_tags` that starts with a well-formed tag."""
    return (
        _with_struct_fields(raw_tags, _parse_single_tag())
        .filter("_corrupt IS NULL")
        .selectExpr("doc", "_k AS k", "_v AS v")
    )


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct, using a generator to avoid re-evaluating it in downstream filters."""
    return df.select("*", inline(array(struct_col)))


def _strict_xml_text() -> Column:
    """Rewrite `xml_text` so that Spark's parser is as strict as the XML specification.

    The parser would treat `<Tag ID=` as `<tag id=`, so uppercase letters in names are doubled. It would
    also accept two code points that XML forbids, so they are replaced with one that it rejects.
    """
    return regexp_replace(
        regexp_replace("xml_text", _UPPERCASE_IN_NAME_PATTERN, "$1$2$2"),
        r"[\x{FFFE}\x{FFFF}]",
        "\x01",
    )


@functools.cache
def _parse_single_tag() -> Column:
    plain_tag = struct(
        plain_markup.attribute("k"), plain_markup.attribute("v"), lit(None)
    ).cast(_SINGLE_TAG_SCHEMA)
    return when(plain_markup.starts_with_plain_tag(), plain_tag).otherwise(
        from_xml(_strict_xml_text(), _SINGLE_TAG_SCHEMA, _XML_OPTIONS)
    )


def _wrap_in_envelope() -> Column:
    with_start_tag = regexp_replace(
        _strict_xml_text(), _PROLOG_PATTERN, f'$1<{_ENVELOPE_TAG} opened="">'
    )
    return concat(with_start_tag, lit(f"</{_ENVELOPE_TAG}>"))


@functools.cache
def _parse_envelope() -> Column:
    """Parse text that is not a plain element with `from_xml`. For plain elements, all fields are null."""
    return when(
        ~plain_markup.is_plain_element(),
        from_xml(_wrap_in_envelope(), _ENVELOPE_SCHEMA, _XML_OPTIONS),
    )


def _plain_or_parsed(plain: Column, parsed: Column) -> Column:
    return when(expr("_opened IS NULL AND _corrupt IS NULL"), plain).otherwise(parsed)


@functools.cache
def _root_name() -> Column:
    root_count = sum(coalesce(array_size(kind), lit(0)) for kind in ELEMENT_KINDS)
    has_single_root = (root_count == 1) & expr(
        "xs_any IS NULL AND _VALUE IS NULL AND _corrupt IS NULL"
    )
    name = coalesce(*(when(isnotnull(kind), kind) for kind in ELEMENT_KINDS))
    return _plain_or_parsed(
        plain_markup.root_name(), when(has_single_root, name)
    ).alias("parsed_kind")


@functools.cache
def _typed_fields() -> tuple[Column, ...]:
    element = get(coalesce(*ELEMENT_KINDS), 0)

    def parse_attribute(
        name: str, data_type: str, parser: Callable[[Column], Column]
    ) -> Column:
        return _plain_or_parsed(
            plain_markup.attribute(name).try_cast(data_type),
            parser(element[f"_{name}"]),
        )

    def cast_children(plain: Column, parsed: Column, data_type: str) -> Column:
        return coalesce(
            _plain_or_parsed(plain.cast(data_type), parsed.cast(data_type)), array()
        )

    node_refs = transform(element["nd"], lambda nd: parse_int(nd["_ref"]))
    members = transform(
        element["member"],
        lambda member: member.withField("_ref", parse_int(member["_ref"])),
    )
    parse_degrees = functools.partial(parse_double, non_finite=True)
    return (
        *(
            parse_attribute(name, "bigint", parse_int).alias(name)
            for name in ("id", "version", "changeset", "uid")
        ),
        *(
            parse_attribute(name, "double", parse_degrees).alias(name)
            for name in ("lat", "lon")
        ),
        parse_attribute("timestamp", "timestamp_ltz", parse_iso_time).alias(
            "edited_at"
        ),
        cast_children(plain_markup.node_refs(), node_refs, "array<bigint>").alias(
            "node_refs"
        ),
        cast_children(plain_markup.members(), members, schemas.MEMBERS).alias(
            "members"
        ),
        cast_children(plain_markup.tags(), element["tag"], schemas.TAGS).alias("tags"),
    )

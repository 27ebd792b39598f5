"""Schemaless attribute extraction from well-formed XML strings, inside the JVM.

`from_xml` needs a schema up front, and `xpath` sets up a parser for every document and path. For
documents known to be well-formed, regular expressions find the same tags at a fraction of the cost.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    xpath,
    zip_with,
)

from kerbstone.functions.binding import bind_once

_NON_ELEMENT_PATTERN = r"(?s)<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|<!DOCTYPE[^>]*>"
# Matches the next attribute of a start tag, capturing its name and unquoted value.
_ATTRIBUTE_PATTERN = r"""(?:\G|<\S+)\s+([^\s=]+)\s*=\s*.((?<=")[^"]*|[^']*)."""
# Matches the end of an element (`</` or `/>`), or a start tag without its closing bracket.
_TAG_BOUNDARY_PATTERN = (
    r"""</|\G(?<!>)/>|<[^=/>]+(?:=\s*(?:"[^"]*"|'[^']*')[^=/>]*)*+"""
)
_XPATH_STEP_PATTERN = r"\*|\w[\w.-]*"
_SHALLOW_XPATH_PATTERN = re.compile(
    rf"/(?P<root>{_XPATH_STEP_PATTERN})(?:/(?P<child>{_XPATH_STEP_PATTERN}))?(?:\[@(?P<key>[\w.-]+)='(?P<value>[^']*)'])?/@(?P<name>[\w.-]+)"
)


def extract_attributes(document: Column, paths: Sequence[str]) -> Column:
    """Return, for each path, an array of the attribute values it selects from a well-formed `document`, in order.

    Each path must be an absolute XPath ending in an attribute. Paths that target the root or its
    children with at most one equality predicate, such as `/*/tag[@k='name']/@v`, are by far the fastest.
    """
    if not all(re.fullmatch(r"/.+/@[\w:.-]+", path) for path in paths):
        raise ValueError(
            f"every path must be absolute and end in /@attribute: {list(paths)}"
        )

    def evaluate_path(path: str, outline: Column) -> Column:
        match = _SHALLOW_XPATH_PATTERN.fullmatch(path)
        return (
            _match_shallow_xpath(outline, **match.groupdict())
            if match
            else xpath(document, lit(path))
        )

    return bind_once(
        _parse_outline(document),
        lambda outline: array(*(evaluate_path(path, outline) for path in paths)),
    )


def extract_all_attributes(document: Column) -> Column:
    """Return the attributes of a well-formed `document` as an array of `(field, values)`.

    Fields are named `@name` for the root and `child/@name` for its children.
    """

    def build_root_field(key: Column, value: Column) -> Column:
        return struct(
            concat(lit("@"), key).alias("field"), array(value).alias("values")
        )

    def get_child_attributes(child: Column) -> Column:
        def build_attribute(key: Column, value: Column) -> Column:
            return struct(
                concat(child["name"], lit("/@"), key).alias("field"),
                value.alias("value"),
            )

        return zip_with(child["keys"], child["values"], build_attribute)

    def group_by_field(attributes: Column) -> Column:
        def collect_values(field: Column) -> Column:
            values = F.filter(
                attributes, lambda attribute: attribute["field"] == field
            )["value"]
            return struct(field.alias("field"), values.alias("values"))

        return transform(array_distinct(attributes["field"]), collect_values)

    def collect_fields(outline: Column) -> Column:
        # Attribute names are unique within an element, so only child attributes need grouping.
        root = get(outline, 0)
        children = F.slice(outline, 2, size(outline))
        root_fields = zip_with(root["keys"], root["values"], build_root_field)
        child_fields = bind_once(
            flatten(transform(children, get_child_attributes)), group_by_field
        )
        return when(size(outline) > 1, concat(root_fields, child_fields)).otherwise(
            root_fields
        )

    return bind_once(_parse_outline(document), collect_fields)


def _parse_outline(document: Column) -> Column:
    """Parse the root and its direct children into an array of `(depth, name, keys, values)`, root first."""

    def parse_element(tag: Column, index: Column) -> Column:
        values = regexp_extract_all(tag, lit(_ATTRIBUTE_PATTERN), 2)
        return struct(
            when(index == 0, 0).otherwise(1).alias("depth"),
            regexp_extract(tag, r"<([^\s/]+)", 1).alias("name"),
            regexp_extract_all(tag, lit(_ATTRIBUTE_PATTERN), 1).alias("keys"),
            when(_needs_decoding(tag), transform(values, _decode_attribute))
            .otherwise(values)
            .alias("values"),
        )

    return transform(_extract_start_tags(document), parse_element)


def _extract_start_tags(document: Column) -> Column:
    """Extract the start tags of the root and its direct children. A self-closing root yields a single tag."""
    has_other_markup = document.contains("<!") | document.contains("<?")
    cleaned_xml = when(
        has_other_markup, regexp_replace(document, _NON_ELEMENT_PATTERN, " ")
    ).otherwise(document)
    tokens = regexp_extract_all(cleaned_xml, lit(_TAG_BOUNDARY_PATTERN), 0)
    indexed_tokens = transform(
        tokens, lambda token, index: struct(token.alias("mark"), index.alias("place"))
    )
    start_tags = F.filter(indexed_tokens, lambda token: ~token["mark"].isin("</", "/>"))
    # Every preceding token is either a start or an end, so depth = starts - ends = 2 * starts - token index.
    shallow_tags = F.filter(
        start_tags, lambda tag, starts_before: 2 * starts_before - tag["place"] <= 1
    )
    return when(document.endswith("/>"), array(cleaned_xml)).otherwise(
        shallow_tags["mark"]
    )


def _needs_decoding(text: Column) -> Column:
    return (
        text.contains("&")
        | text.contains("\t")
        | text.contains("\r")
        | text.contains("\n")
    )


def _decode_attribute(value: Column) -> Column:
    """Decode an attribute value. Only entity or character references, tabs and line breaks need the XML parser."""
    element = concat(lit('<a v="'), replace(value, lit('"'), lit("&quot;")), lit('"/>'))
    parsed = from_xml(element, "_v string", {"ignoreSurroundingSpaces": "false"})
    return when(_needs_decoding(value), parsed["_v"]).otherwise(value)


def _match_shallow_xpath(
    outline: Column,
    root: str,
    child: str | None,
    key: str | None,
    value: str | None,
    name: str,
) -> Column:
    def matches_step(element: Column, step: str) -> Column:
        return lit(True) if step == "*" else element["name"] == step

    def get_attribute(element: Column, attribute_name: str) -> Column:
        return get(
            element["values"],
            (array_position(element["keys"], attribute_name) - 1).cast("int"),
        )

    def select_value(element: Column) -> Column:
        on_path = (
            (element["depth"] == int(bool(child)))
            & matches_step(outline[0], root)
            & matches_step(element, child or root)
        )
        return when(
            on_path & (get_attribute(element, key) == value) if key else on_path,
            get_attribute(element, name),
        )

    return array_compact(transform(outline, select_value))

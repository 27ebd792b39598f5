"""Regex fast path for the plain XML that map tools write, which makes up nearly all of any extract.

Initializing an XML parser takes far longer than parsing a typical element. Text that matches a
pattern here is guaranteed to be well-formed and needs no unescaping, so its values can be extracted
directly. All other text, well-formed or not, falls back to the XML parser.

All functions read the `xml_text` column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    when,
)

# Values contain no quotes or `=`, so `name="` can only be the start of an attribute.
_TEXT = r"""[^"'<&=\x00-\x1F\x{FFFE}\x{FFFF}]*"""
_INTEGER = r"-?\d{1,18}"
_DEGREES = r"-?\d+\.\d+"
_VALUE = """=.([^"']*)"""

_ROOT_ATTRIBUTES = {
    "version": _INTEGER,
    "timestamp": r"[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\dZ",
    "changeset": _INTEGER,
    "uid": _INTEGER,
    "user": f"{_TEXT}(?:&(?:amp|lt|gt|quot|apos);{_TEXT})*+",
    "lat": _DEGREES,
    "lon": _DEGREES,
}


def _attributes_pattern(**values: str) -> str:
    """Build a regex for attributes that use the text's first quote character (group 2 of the element and tag patterns)."""
    return "".join(rf"[ \t]{name}=\2{value}\2" for name, value in values.items())


# Root attributes may appear in any order but at most once: each sets an empty capture group and
# fails to match if that group is already set.
_ROOT_ATTRIBUTE = "|".join(
    rf"{_attributes_pattern(**{name: value})}(?!\{group})()"
    for group, (name, value) in enumerate(_ROOT_ATTRIBUTES.items(), start=3)
)
_ROOT = rf"""<(node|way|relation) id=(["']){_INTEGER}\2(?:{_attributes_pattern(visible=_TEXT)})?(?:{_ROOT_ATTRIBUTE})*+ ?"""
_TAG_REST = f"{_attributes_pattern(k=_TEXT, v=_TEXT)} ?(?:/>|></tag>)"
_ND = f"nd{_attributes_pattern(ref=_INTEGER)} ?/>"
_MEMBER = f"member{_attributes_pattern(type=_TEXT, ref=_INTEGER, role=_TEXT)} ?/>"
_CHILD = f"<(?:{_ND}|tag{_TAG_REST}|{_MEMBER})"


def is_plain_element() -> Column:
    """Check whether the text is exactly one plain node, way or relation."""
    return col("xml_text").rlike(
        rf"\A{_ROOT}(?:/>|>(?:[ \t\r\n]*{_CHILD})*+[ \t\r\n]*</\1>)\z"
    )


def starts_with_plain_tag() -> Column:
    """Check whether the text starts with a complete plain `<tag>` element."""
    return col("xml_text").rlike(rf"""\A<(tag)(?=.k=(["'])){_TAG_REST}""")


def root_name() -> Column:
    """Extract the root name of a plain element: node, way or relation."""
    return substr(substring_index("xml_text", " ", 1), lit(2))


def attribute(name: str) -> Column:
    """Extract the first attribute called `name`, or null. Do not use for `user`, the only one that may need unescaping."""
    return when(
        col("xml_text").contains(f"{name}="),
        regexp_extract("xml_text", name + _VALUE, 1),
    )


def node_refs() -> Column:
    """Extract the node references of a plain element as strings, or null if it is self-closing."""
    return _when_has_children(_extract_attribute_values("<nd.ref"))


def members() -> Column:
    """Extract the members of a plain element as structs of strings, or null if it is self-closing."""
    return _when_has_children(
        arrays_zip(
            _extract_attribute_values("type"),
            _extract_attribute_values("ref(?<!<nd.ref)"),
            _extract_attribute_values("role"),
        )
    )


def tags() -> Column:
    """Extract the tags of a plain element, or null if it is self-closing."""
    return _when_has_children(
        arrays_zip(_extract_attribute_values("k"), _extract_attribute_values("v"))
    )


def _extract_attribute_values(name_pattern: str) -> Column:
    return regexp_extract_all("xml_text", lit(name_pattern + _VALUE))


def _when_has_children(children: Column) -> Column:
    return when(~col("xml_text").endswith("/>"), children)

"""Predicates and accessors for an element's `tags` column, an ordered array of `(k, v)` whose keys may repeat.

Strings are matched exactly. Predicates never return null, even if a tag's key or value is null.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    concat_ws,
    get,
    lit,
    struct,
    transform,
)


class Tag(NamedTuple):
    """A key-value pair."""

    k: str
    v: str


BUILDING_KEY = "building"
HIGHWAY_KEY = "highway"
NAME_KEY = "name"
STREET_KEY = "addr:street"
HUMP_TAG = Tag("traffic_calming", "hump")
LIFT_GATE_TAG = Tag("barrier", "lift_gate")

# The highway types that the lift-gate reports cover.
MINOR_HIGHWAY_TYPES = ("path", "service", "road", "unclassified")


def _tag_position(tag: Tag) -> Column:
    """Return the first 1-based position of `tag`, or 0 if absent. Unlike `exists`, this supports codegen."""
    return array_position("tags", struct(lit(tag.k).alias("k"), lit(tag.v).alias("v")))


def has_key(key: str) -> Column:
    """Return whether any tag has this key."""
    return array_position("tags.k", key) > 0


def has_tag(tag: Tag) -> Column:
    """Return whether any single tag matches both the key and the value of `tag`."""
    return _tag_position(tag) > 0


def has_tag_before(tag: Tag, pos: Column) -> Column:
    """Return whether `tag` occurs before the 0-based index `pos`."""
    return _tag_position(tag).between(1, pos)


def first_tag_value(key: str) -> Column:
    """Return the value of the first tag with this key, or null if there is none."""
    return get("tags.v", (array_position("tags.k", key) - 1).cast("int"))


def get_tag_values(key: str) -> Column:
    """Return the values of all tags with this key, in order and including nulls."""
    return F.filter("tags", lambda tag: tag["k"] == key)["v"]


def format_tags() -> Column:
    """Format the tags as `k=v|k=v`, rendering null keys and values as empty strings."""
    pairs = transform("tags", lambda tag: concat_ws("", tag["k"], lit("="), tag["v"]))
    return array_join(pairs, "|")


def array_length(array_col: Column | str) -> Column:
    """Return the size of an array of tags, references or members as a bigint."""
    return array_size(array_col).cast("bigint")

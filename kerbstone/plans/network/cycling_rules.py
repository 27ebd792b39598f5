"""Bicycle access rules derived from tags. Tag values are lowercased and trimmed before comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from kerbstone.functions.tags import HIGHWAY_KEY, first_tag_value
from kerbstone.operators.elements import filter_latest_elements

# Access tag values that allow or deny public cycling.
ALLOWED_ACCESS_VALUES = ("yes", "designated", "permissive", "official", "destination")
DENIED_ACCESS_VALUES = (
    "no",
    "private",
    "dismount",
    "use_sidepath",
    "customers",
    "delivery",
    "permit",
    "agricultural",
    "forestry",
)

# Highway types that are closed to bicycles unless a `bicycle` tag allows access.
CLOSED_HIGHWAYS = (
    "motorway",
    "motorway_link",
    "busway",
    "raceway",
    "footway",
    "pedestrian",
    "steps",
    "corridor",
    "platform",
    "bridleway",
)

# Highway types that are unbuilt or out of use, and so never rideable regardless of other tags.
UNBUILT_HIGHWAYS = (
    "proposed",
    "planned",
    "construction",
    "disused",
    "abandoned",
    "razed",
)

# Barriers that a cyclist can pass unless they are locked or access is denied.
PASSABLE_BARRIERS = (
    "no",
    "entrance",
    "gate",
    "lift_gate",
    "swing_gate",
    "bollard",
    "block",
    "cycle_barrier",
    "kerb",
    "cattle_grid",
    "toll_booth",
    "height_restrictor",
)

ONEWAY_FORWARD_VALUES = ("yes", "true", "1")
ONEWAY_BACKWARD_VALUES = ("-1", "reverse")


def _value(key: str) -> Column:
    return nullif(lower(trim(first_tag_value(key))), lit(""))


def _tag_value_in(key: str, *values: str) -> Column:
    return coalesce(_value(key).isin(*values), lit(False))


def _resolve_access(*keys: str) -> Column:
    """Return whether the first of `keys` with a recognised value allows access, or null if none has one."""
    access_flags = (
        when(
            value.isin(*ALLOWED_ACCESS_VALUES, *DENIED_ACCESS_VALUES),
            value.isin(*ALLOWED_ACCESS_VALUES),
        )
        for value in map(_value, keys)
    )
    return coalesce(*access_flags)


def is_passable() -> Column:
    """Return whether an element's access tags and barrier both let a cyclist pass.

    The most specific access key takes precedence, but none overrides `locked=yes`. Only a `bicycle`
    tag can mark a normally impassable barrier as passable.
    """
    is_barrier_passable = (
        _value("barrier").isNull()
        | _tag_value_in("barrier", *PASSABLE_BARRIERS)
        | _tag_value_in("bicycle", *ALLOWED_ACCESS_VALUES)
    )
    return (
        coalesce(_resolve_access("bicycle", "vehicle", "access"), lit(True))
        & is_barrier_passable
        & ~_tag_value_in("locked", "yes")
    )


def is_rideable() -> Column:
    """Return whether a cyclist may ride along a highway."""
    is_closed_type = _tag_value_in(HIGHWAY_KEY, *CLOSED_HIGHWAYS) | _tag_value_in(
        "motorroad", "yes"
    )
    return (
        is_passable()
        & ~_tag_value_in(HIGHWAY_KEY, *UNBUILT_HIGHWAYS)
        & (~is_closed_type | _tag_value_in("bicycle", *ALLOWED_ACCESS_VALUES))
    )


def allowed_directions() -> dict[str, Column]:
    """Return boolean columns for whether a cyclist may ride `forward` (in the way's node order) and `backward`."""
    has_contraflow = _tag_value_in(
        "cycleway", "opposite", "opposite_lane", "opposite_track"
    )
    is_roundabout = _tag_value_in("junction", "roundabout", "circular")
    oneway = coalesce(
        _value("oneway:bicycle"),
        when(has_contraflow, "no"),
        _value("oneway"),
        when(is_roundabout, "yes").otherwise("no"),
    )
    return {
        "forward": ~oneway.isin(*ONEWAY_BACKWARD_VALUES),
        "backward": ~oneway.isin(*ONEWAY_FORWARD_VALUES),
    }


def turn_restrictions(relations: DataFrame) -> DataFrame:
    """Return the turn restrictions that apply to cyclists, with their members split by role and kept in order.

    The columns are `id`, `from_ways`, `via_nodes`, `via_ways`, `to_ways`, `is_mandatory` and `is_u_turn`.
    A mandatory turn (`only_...`) must be followed in full; a prohibited turn (`no_...`) must not be completed.
    """

    def get_member_refs(kind: str, role: str) -> Column:
        return F.filter(
            "members",
            lambda member: (member["kind"] == kind) & (member["role"] == role),
        )["ref"]

    restriction_type = coalesce(_value("restriction:bicycle"), _value("restriction"))
    is_exempt = coalesce(_value("except").rlike(r"(^|;)\s*bicycle\s*(;|$)"), lit(False))
    applies_to_bicycles = (
        _tag_value_in("type", "restriction", "restriction:bicycle")
        & restriction_type.rlike("^(no|only)_")
        & ~is_exempt
    )
    return filter_latest_elements(
        relations,
        applies_to_bicycles,
        from_ways=get_member_refs("way", "from"),
        via_nodes=get_member_refs("node", "via"),
        via_ways=get_member_refs("way", "via"),
        to_ways=array_compact(get_member_refs("way", "to")),
        is_mandatory=restriction_type.startswith("only_"),
        is_u_turn=restriction_type.endswith("u_turn"),
    )

"""Write map elements as XML extracts.

Spark's XML writer supports only one element type per file and does not escape tabs or line breaks in
attributes, so parsers normalize them to spaces. The XML is therefore built with column expressions
and written as text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    transform,
    translate,
    unix_seconds,
    when,
)

from kerbstone.parallelism import get_shuffle_partitions
from kerbstone.schemas import ELEMENT_KINDS
from kerbstone.sources.xml_cutting import OSM_END_TAG

_XML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6" generator="kerbstone">'
)

# Characters that are invalid in XML, and characters that must be escaped in attribute values.
_INVALID_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def write_extract(elements: DataFrame, folder: str, files: int | None = None) -> None:
    """Write `elements`, in the schema returned by `union_elements`, to a new folder of well-formed XML files.

    Each file has an `osm` root and lists its nodes, then ways, then relations. References may point to
    elements in other files. `files` sets the file count and defaults to the number of shuffle partitions.
    """
    write_markup(
        elements.select(
            "kind", "id", _serialize_element(elements.columns).alias("markup")
        ),
        folder,
        files,
    )


def write_markup(records: DataFrame, folder: str, files: int | None = None) -> None:
    """Like `write_extract`, but for `records` with a `kind`, an `id` of any type and pre-serialized `markup`."""
    spark = records.sparkSession
    files = files or get_shuffle_partitions(spark)
    section = array_position(lit(list(ELEMENT_KINDS)), col("kind")).alias("section")
    body = records.select(
        pmod(F.hash("id"), files).alias("file"), section, "id", "markup"
    )
    header_footer_map = create_map(
        lit(0), lit(_XML_HEADER), lit(len(ELEMENT_KINDS) + 1), lit(OSM_END_TAG)
    )
    headers_and_footers = spark.range(files, numPartitions=1).select(
        col("id").cast("int").alias("file"),
        explode(header_footer_map).alias("section", "markup"),
    )
    (
        body.unionByName(headers_and_footers, allowMissingColumns=True)
        .repartitionById(files, "file")
        .sortWithinPartitions("section", "id")
        .select("markup")
        .write.option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _serialize_element(columns: list[str]) -> Column:
    children = [
        _serialize_children(array_compact("node_refs"), "nd", lambda ref: {"ref": ref})
    ]
    if "members" in columns:
        children.append(
            _serialize_children(col("members"), "member", _member_attributes)
        )
    children.append(
        _serialize_children(
            col("tags"),
            "tag",
            lambda tag: {"k": _escape_xml(tag["k"]), "v": _escape_xml(tag["v"])},
        )
    )
    attributes = {
        "id": col("id"),
        "version": col("version"),
        "timestamp": _format_iso_timestamp("edited_at"),
        "changeset": col("changeset"),
        "uid": col("uid"),
        "lat": _format_degrees("lat"),
        "lon": _format_degrees("lon"),
    }
    array_columns = [
        name for name in ("node_refs", "members", "tags") if name in columns
    ]
    content = concat_ws("", lit(">"), *children, lit("\n </"), "kind", lit(">"))
    suffix = when(greatest(*map(array_size, array_columns)) > 0, content).otherwise(
        "/>"
    )
    return concat(lit(" <"), "kind", _serialize_attributes(attributes), suffix)


def _member_attributes(member: Column) -> dict[str, Column]:
    return {
        "type": _escape_xml(member["kind"]),
        "ref": member["ref"],
        "role": _escape_xml(member["role"]),
    }


def _serialize_children(
    children: Column,
    tag_name: str,
    get_attributes: Callable[[Column], dict[str, Column]],
) -> Column:
    prefix = lit(f"\n  <{tag_name}")
    suffix = lit("/>")
    return transform(
        children,
        lambda child: concat(
            prefix, _serialize_attributes(get_attributes(child)), suffix
        ),
    )


def _serialize_attributes(attributes: dict[str, Column]) -> Column:
    """Serialize attributes as `name="value"` pairs, omitting those with null values."""
    return concat_ws(
        "",
        *(
            concat(lit(f' {name}="'), value.cast("string"), lit('"'))
            for name, value in attributes.items()
        ),
    )


def _escape_xml(text: Column) -> Column:
    text = regexp_replace(text, _INVALID_CHARS_PATTERN, "")
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _format_degrees(col_name: str) -> Column:
    """Format a coordinate with the conventional seven decimal places if lossless, otherwise at full precision."""
    exact = col(col_name)
    rounded = exact.try_cast("decimal(10, 7)")
    return when(rounded.cast("double") == exact, rounded.cast("string")).otherwise(
        exact.cast("string")
    )


def _format_iso_timestamp(col_name: str) -> Column:
    utc_timestamp = timestamp_add(
        "SECOND", unix_seconds(col_name), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))

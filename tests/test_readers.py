"""Test the XML and CSV readers against Python's standard library. The malformed inputs are synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, length, spark_partition_id

from kerbstone.functions.xml_paths import extract_all_attributes
from kerbstone.plans.loading.inference import infer_xml_schema, read_trip_file
from kerbstone.plans.loading.splitting import split_extracts
from kerbstone.plans.loading.xml_columns import (
    DEFAULT_FIELD_PATHS,
    extract_fields,
    parse_and_report,
)
from kerbstone.sources import xml_cutting
from kerbstone.sources.lines import read_lines, read_markup
from kerbstone.sources.trip_files import scan_trips
from kerbstone.sources.xml_cutting import split_numbered_records, split_records
from kerbstone.sources.xml_parsing import is_well_formed_xml, scan_elements, scan_tags
from tests import mini_city
from tests.made_up_tables import random_xml_element
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    make_line_rows,
    read_part_files,
)

EDGE_CASE_FILES = [
    '<osm>\n<node\n id="1"/>\n<way\n\n id="2"\n/><node\n/>\n</osm>',
    '<osm>\n<node id="1"/>\n<way',
    "<osm>\n<way\n",
    "<node",
    '<node<node id="1"/><nodes/><relation/></osm>junk\n<osm>\n<way>\n</way>\n\n</osm>\nmore junk',
    "<osm>\n<waypoints/>\n</osm>",
    "",
    '<way id="1">\n' + '<nd ref="7"/>\n' * 200 + "</way>",
]

EDGE_CASE_RECORDS = [
    '<?xml version="1.0" encoding="UTF-8"?>\n<node id="1"/>',
    ' <?xml version="1.0"?><node id="1"/>',
    '<!DOCTYPE node><!-- note --><node id="1"/><?done?>\n',
    '<node id="1" id="2"/>',
    '<node id="1"/>text',
    '<node id="1"/><bounds/>',
    '<node id="1"/><way id="2"/>',
    '<node id="&#49;&#x32;"><tag k="a\tb\r\nc" v="&#10;&#x1F6B2;&amp;lt;"/></node>',
    '<node id="&nbsp;"/>',
    '<node id="&#0;"/>',
    '<node id="\x01"/>',
    "<node id = '1' ><!-- <tag k='a'/> --><![CDATA[<tag k='b'/>]]>text<tag k='c'>text</tag></node >",
    '<way><x><nd ref="1"/><tag k="a"/></x><nd ref="2"><nd ref="3"/></nd></way>',
    '<way><tag k="a"></way></tag>',
    '<Node id="1"/>',
    '<node ID="1" Version="2">&#xE5;<Tag k="a"/><tag K="A" v="B"/><ND ref="1"/></node>',
    '<node id="1" version="2" uid="3" version="2"/>',
    '<node id="1" user="a version=" uid="3"/>',
    '<node id="1" user="a &amp; b"><tag k="v" v="k"/><tag k="\uffff" v=""/></node>',
    '<way id="-1" visible="true" version=""><member type="" ref="2" role=""/><nd ref="-3" /></way>',
    '<way id="1"><nd ref="1"/></node>',
    '<osm><node id="1"/></osm>',
    '<node id="9223372036854775807" version="9223372036854775808"/>',
    """<!-- <x a="1"/> --> <node id\n=\n'1' user='say "a=&amp;" />' note="it's b='2'" />""",
    '<way><nd ref="1"/>/><tag k="a"><nd ref="2"/></tag> v="b"/></way>',
]


def records_of(text):
    chunks = re.split(r"(?=<(?:node|way|relation)[ \t\r\n/>])", text)[1:]
    return [
        (re.match(r"<(\w+)", chunk)[1], chunk.split("</osm>")[0].rstrip(" \t\r\n"))
        for chunk in chunks
    ]


def try_parse_xml(text):
    try:
        return ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


def try_parse_int64(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def mutate_text(rng, text):
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", "", *"<>&\"'/= \n", "<!--x-->", "&#65;"])
        + text[pos + rng.randrange(3) :]
    )


@pytest.mark.parametrize("block_bits", [0, 2, 12])
def test_record_splitting_is_independent_of_block_boundaries(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(xml_cutting, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(xml_cutting, "ZONE_BITS", 2)
    rng = random.Random(block_bits)
    fragments = [
        "<node",
        "<way",
        "<relation",
        "<nodes",
        "\n",
        "\n",
        "\n",
        " ",
        "/>",
        "x",
        "</osm>",
    ]
    files = [
        *EDGE_CASE_FILES,
        mini_city.EXTRACT_XML,
        *("".join(rng.choices(fragments, k=60)) for _ in range(60)),
    ]
    steps = (1, 2, 3, 2**30)
    lines = [
        line
        for n, text in enumerate(files)
        for line in make_line_rows(str(n), text, step=steps[n % 4])
    ]
    lines = make_df(spark, "extract_lines", rng.sample(lines, len(lines)))
    expected = [
        (str(file_index), record_no, *record)
        for file_index, text in enumerate(files)
        for record_no, record in enumerate(records_of(text), 1)
    ]
    assert_same_rows(split_numbered_records(lines), expected)
    assert_same_rows(
        split_records(lines, ["way"]),
        [(doc, kind, text) for doc, _, kind, text in expected if kind == "way"],
    )


def test_split_records_rejects_unknown_kinds(spark):
    with pytest.raises(ValueError, match="kinds"):
        split_records(make_df(spark, "extract_lines", []), ["area"])


@pytest.mark.parametrize("partitions", [{}, {"spark.sql.files.maxPartitionNum": "3"}])
def test_reads_files_across_multiple_input_splits(
    spark, spark_settings, tmp_path, partitions
):
    spark_settings(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
            **partitions,
        }
    )
    for subdir in ("north", "south"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "city.osm").write_text(
            mini_city.EXTRACT_XML, encoding="utf-8", newline="\r\n"
        )
    lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 2
    expected = [
        (record_no, *record)
        for record_no, record in enumerate(records_of(mini_city.EXTRACT_XML), 1)
    ]
    assert_same_rows(split_numbered_records(lines).drop("doc"), expected * 2)


def test_single_line_file_is_read_in_parallel_and_split_into_well_formed_files(
    spark, spark_settings, tmp_path
):
    spark_settings(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    valid_records = [
        f'<node id="{n}"><tag k="ø" v="{n}"/></node>' if n % 9 else f'<way id="{n}"/>'
        for n in range(9000)
    ]
    (tmp_path / "in.osm").write_text(
        f'<osm>{"".join(valid_records[:99])}<way id=5>{"".join(valid_records[99:])}</osm>',
        "utf-8",
    )
    markup = read_markup(spark, str(tmp_path / "in.osm"))
    assert markup.select(spark_partition_id()).distinct().count() > 5
    assert markup.agg(F.max(length("fragment"))).first()[0] < 30
    assert (
        scan_elements(markup, "way").count() == 1000
        and scan_tags(markup).count() == 8000
    )

    split_extracts(markup, str(tmp_path / "out"), files=3)
    files = [
        path.read_text("utf-8")
        for path in (tmp_path / "out" / "extracts").glob("part-*")
    ]
    assert [ElementTree.fromstring(text).tag for text in files] == ["osm"] * 3
    assert sorted(line for text in files for line in text.splitlines()[2:-1]) == sorted(
        valid_records
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("doc"),
        [(100, "way", "<way id=5>")],
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([], []),
        ([("a", 0, "<way>")], [("a", 1, "way", "<way>", "quarantined")]),
        (
            [
                ("a", 0, "<way/>"),
                ("a", 0, "<way/>"),
                ("a", 1, None),
                (None, 0, "<node/>"),
            ],
            [
                ("a", 1, "way", "<way/>", "written"),
                ("a", 2, "way", "<way/>", "written"),
            ],
        ),
        (
            [("a", None, "<node>"), ("a", -5, "<way/>")],
            [
                ("a", None, "node", "<node>", "quarantined"),
                ("a", 2, "way", "<way/>", "written"),
            ],
        ),
    ],
)
def test_split_extracts_handles_empty_input_nulls_and_duplicate_lines(
    spark, tmp_path, lines, expected
):
    lines = make_df(
        spark,
        "extract_lines",
        [dict(zip(("doc", "line_no", "line"), line)) for line in lines],
    )
    assert_same_rows(split_extracts(lines, str(tmp_path / "out"), files=1), expected)
    written = read_part_files(tmp_path / "out" / "extracts").splitlines()[2:-1]
    assert written == [text for *_, text, status in expected if status == "written"]
    quarantined = [record[:-1] for record in expected if record[-1] == "quarantined"]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), quarantined)


def test_ways_match_spark_xml_reader_on_well_formed_file(spark, mini_files):
    schema = "_id bigint, nd array<struct<_ref: bigint>>, tag array<struct<_k: string, _v: string>>"
    native_df = (
        spark.read.schema(schema)
        .xml(mini_files[0], rowTag="way")
        .select("_id", "nd._ref", "tag._k", "tag._v")
    )
    ways_df = scan_elements(read_lines(spark, mini_files[0]), "way").select(
        "id", "node_refs", "tags.k", "tags.v"
    )
    assert_same_rows(
        ways_df,
        [
            (way_id, *(values or [] for values in arrays))
            for way_id, *arrays in collect_rows(native_df)
        ],
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base_records = [
        text.replace('"', quote)
        for _, text in records_of(mini_city.EXTRACT_XML)
        for quote in "\"'"
    ]
    return EDGE_CASE_RECORDS + [
        mutate_text(rng, text)
        for text in base_records * 200 + [random_xml_element(rng) for _ in range(3000)]
    ]


@pytest.fixture(scope="module")
def records(spark, texts):
    return make_df(
        spark,
        "xml_records",
        [
            {"record_id": record_id, "xml_text": text}
            for record_id, text in enumerate(texts)
        ],
    )


def test_extracted_fields_and_attributes_match_elementtree(texts, records):
    expected_fields, expected_attributes = [], []
    for record_id, root in (
        (record_id, root)
        for record_id, text in enumerate(texts)
        if (root := try_parse_xml(text)) is not None
    ):
        for field, path in DEFAULT_FIELD_PATHS.items():
            element_path, name = path.removeprefix("/*").split("/@")
            values = [
                element.get(name)
                for element in root.findall(f".{element_path}")
                if name in element.attrib
            ]
            expected_fields += [
                (record_id, field, pos, value, try_parse_int64(value))
                for pos, value in enumerate(values)
            ]
        expected_attributes += [
            (record_id, f"@{name}", value) for name, value in root.items()
        ]
        expected_attributes += [
            (record_id, f"{child.tag}/@{name}", value)
            for child in root
            for name, value in child.items()
        ]
    assert_same_rows(extract_fields(records), expected_fields)
    attributes_df = records.filter(is_well_formed_xml()).select(
        "record_id", inline(extract_all_attributes(col("xml_text")))
    )
    assert_same_rows(
        attributes_df.withColumn("values", explode("values")), expected_attributes
    )


def test_schema_inference_handles_null_duplicate_and_malformed_lines(spark):
    texts = [
        *['<node id="1" lat="2" note=""/>'] * 2,
        None,
        "<node id='&#50;' lat = '2.5' at='2024-02-29T00:00:00Z' />",
        "<node/>",
        '<node id="x" id="y"/>',
        '<way id="3"><nd ref="1"/><!-- <nd ref="x"/> --><tag k="1"><nd ref="x"/></tag><nd ref="2"/></way>',
        '<way id=" 4" at="2023-02-29T00:00:00Z"><nd/></way>',
    ]
    lines = [
        {"doc": "a", "line_no": index // 2, "line": text}
        for index, text in enumerate(texts)
    ]
    lines.append({"doc": None, "line_no": 0, "line": '<relation id="5"/>'})
    expected = [
        ("node", "@id", 3, False, 1, "bigint"),
        ("node", "@lat", 3, False, 1, "double"),
        ("node", "@note", 2, False, 1, "string"),
        ("node", "@at", 1, False, 1, "timestamp"),
        ("way", "@id", 2, True, 1, "string"),
        ("way", "@at", 1, False, 1, "string"),
        ("way", "nd/@ref", 1, False, 2, "bigint"),
        ("way", "tag/@k", 1, False, 1, "bigint"),
    ]
    assert_same_rows(infer_xml_schema(make_df(spark, "extract_lines", lines)), expected)
    assert_same_rows(infer_xml_schema(make_df(spark, "extract_lines", [])), [])


def test_parses_well_formed_elements_and_reports_skipped_records(
    spark, texts, records, tmp_path
):
    roots = {record_id: try_parse_xml(text) for record_id, text in enumerate(texts)}
    expected = {
        record_id: (
            root.tag,
            try_parse_int64(root.get("id")),
            try_parse_int64(root.get("version")),
            [try_parse_int64(nd.get("ref")) for nd in root.findall("nd")],
            [{"k": tag.get("k"), "v": tag.get("v")} for tag in root.findall("tag")],
        )
        for record_id, root in roots.items()
        if root is not None and root.tag in ("node", "way", "relation")
    }
    parsed_df = parse_and_report(records, str(tmp_path / "skipped"))
    assert_same_rows(
        parsed_df.select("record_id", "kind", "id", "version", "node_refs", "tags"),
        [(record_id, *fields) for record_id, fields in expected.items()],
    )
    skipped = [
        (record_id, text)
        for record_id, text in enumerate(texts)
        if record_id not in expected
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "skipped")), skipped)


@pytest.mark.parametrize("step", [1, 5000])
def test_malformed_tag_does_not_affect_other_tags(spark, step):
    text = """<osm><tag k="first"/><node id=1><tag k="a" v="1"/><tag k="bad" v="A & B"/><tag k="b" v="007" />
      <tag k="unclosed" v="1/>
      <tag k="c"

           v="two
lines"/><tags k="no"/><tag k="twice" k="again"/>
      <tag v='/>' k='d'>
      </tag>
      <tag k="never ended"><tag k="outer"><tag k="inner"/></tag><tag k="bad child"><nd ref=1/></tag>
      <tag k="with child">
      <nd ref="1"/>
      </tag><tag/><tag k="&#97;" v=" &lt;ø&gt; "/><tag k="tab" v="x\ty"/>
      <tag k="cut" v="of"""
    lines = make_df(spark, "extract_lines", make_line_rows("a.osm", text, step))
    expected = [("a", "1"), ("b", "007"), ("c", "two lines"), ("d", "/>")]
    expected += [(None, None), ("a", " <ø> "), ("tab", "x y")]
    expected += [(key, None) for key in ("first", "outer", "inner", "with child")]
    assert_same_rows(scan_tags(lines).drop("doc"), expected)
    assert_same_rows(scan_tags(lines, "a").drop("doc"), [("a", "1"), ("a", " <ø> ")])


def test_xpath_selects_attributes_in_document_order(spark):
    text = '<r ID="1"><member type="way" ref="5"/><member type="node" ref="6"/><member type="way" ref=" 7"/></r>'
    records = make_df(
        spark,
        "xml_records",
        [{"record_id": 1, "xml_text": text}, {"record_id": 2, "xml_text": "<r"}],
    )
    fields = extract_fields(
        records,
        {
            "id": "/*/@id",
            "way": "/r/member[@type='way']/@ref",
            "2nd": "//member[2]/@ref",
        },
    )
    assert_same_rows(
        fields,
        [(1, "way", 0, "5", 5), (1, "way", 1, " 7", None), (1, "2nd", 0, "6", 6)],
    )
    with pytest.raises(ValueError, match="attribute"):
        extract_fields(records, {"children": "/*/member"})


def test_trip_strings_round_trip_through_csv_quoting(spark):
    rng = random.Random(4)
    rows = [
        ["".join(rng.choices('aø ,"\\\t#', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    header = ["end_station_name", "start_station_description", "start_station_name"]
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(
            buffer := io.StringIO(), quoting=quoting, lineterminator="\n"
        ).writerows([header, *rows])
        lines += make_line_rows(f"{quoting}.csv", buffer.getvalue())
    trips = scan_trips(make_df(spark, "trip_lines", lines)).select(*header, "trip_id")
    assert_same_rows(
        trips, [(*(field or None for field in row), None) for row in rows] * 2
    )


def test_scan_trips_handles_very_wide_rows_and_headers(spark):
    wide_header = ",".join([*(f"c{index}" for index in range(1999)), "trip_id"])
    lines = make_line_rows(
        "surplus.csv", "trip_id,duration\n1,60" + ",x" * 21_000 + "\n2,61"
    )
    lines += make_line_rows("wide.csv", f"{wide_header}\n{',' * 1999}3\n4")
    trips = scan_trips(
        make_df(spark, "trip_lines", lines), "trip_id int, duration double, c0 string"
    ).drop("doc")
    assert_same_rows(
        trips, [(1, 60.0, None), (2, 61.0, None), (3, None, None), (None, None, "4")]
    )


def test_read_trip_file_infers_types_for_all_columns(spark):
    text = "id,a.b,ID,,at\n007,1,5000000000,007,2023-10-29 02:30:00\n8,.5,1,x"
    lines = make_df(
        spark,
        "trip_lines",
        make_line_rows("a.csv", text) + make_line_rows("b.csv", "id\nx"),
    )
    trips = read_trip_file(lines, "a.csv")
    assert (
        trips.schema.simpleString()
        == "struct<id:int,a.b:double,ID_c2:bigint,_c3:string,at:timestamp>"
    )
    assert_same_rows(
        trips,
        [
            (7, 1.0, 5 * 10**9, "007", datetime(2023, 10, 29, 2, 30)),
            (8, 0.5, 1, "x", None),
        ],
    )

"""A tiny synthetic OSM extract and trip file with hand-computed expected results. Whitespace is significant."""

EXTRACT_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <node id="1" version="1"/>
 <node id="2" version="9">
  <tag k="addr:street" v="Storgata"/>
  <tag k="traffic_calming" v="hump"/>
 </node>
 <node id="3" version="9">
  <tag k="addr:street" v="Tøyengata"/>
  <tag k="building" v="kiosk"/>
 </node>
 <node id="4" version="2">
  <tag k="traffic_calming" v="hump"/>
 </node>
 <node id="5000000000" version="3">
  <tag k="barrier" v="lift_gate"/>
  <tag k="name" v="Torget"/>
  <tag k="traffic_calming" v="bump"/>
 </node>
 <way id="10" version="12">
  <nd ref="2"/> <nd ref="1"/> <nd ref="3"/> <nd ref="2"/>
  <tag k="addr:street" v="Storgata"/>
  <tag k="building" v="yes"/>
 </way>
 <way id="11" version="1">
  <nd ref="1"/> <nd ref="3"/> <nd ref="99"/>
  <tag k="building" v="no"/>
  <tag k="building:levels" v="007"/>
 </way>
 <way id="12" version="1">
  <nd ref="1"/> <nd ref="2"/> <nd ref="4"/>
  <tag k="barrier" v="lift_gate"/>
  <tag k="highway" v="service"/>
 </way>
 <way id="13" version="1">
  <nd ref="3"/> <nd ref="4"/>
  <tag k="highway" v="path"/>
  <tag k="barrier" v="lift_gate"/>
 </way>
 <way id="14" version="1">
  <nd ref="1"/> <nd ref="5000000000"/>
  <tag k="highway" v="road"/>
 </way>
 <way id="15" version="1">
  <tag k="highway" v="residential"/>
 </way>
 <way id="16" version="1">
  <nd ref="1"/>
 </way>
 <relation id="20" version="30">
  <member type="way" ref="10" role="outer"/>
  <tag k="addr:street" v="Storgata"/>
  <tag k="building" v="yes"/>
 </relation>
</osm>
"""

TRIPS_CSV = """start_station_name,start_station_description
Storgata,by the tram stop
Storgata,by the tram stop
Storgata,"north side, by the bank"
Torget,at the fountain
Torget,at the fountain
Tøyengata,
storgata,wrong case
Utenfor,not in the extract
,no name
"""

EXPECTED_RESULTS = {
    "building_count": [('k="building"', 4)],
    "building_token_split": [
        (True, 4, "buildingtrue: 4"),
        (False, 226, "buildingfalse: 226"),
    ],
    "addr_tags_per_street": [("Storgata", 3), ("Tøyengata", 1)],
    "node_addr_tags_per_street": [("Storgata", 1), ("Tøyengata", 1)],
    "most_updated_node": [(2, 9)],
    "most_updated_node_per_document": [(2, 9)],
    "top_highways_by_nodes": [(12, 3), (13, 2), (14, 2), (15, 0)],
    "highway_node_counts": [(12, 3), (13, 2), (14, 2), (15, 0)],
    "avg_building_nodes": [(3.5,)],
    "avg_building_nodes_truncated": [(3,)],
    "lift_gate_ways_by_type": [("path", 1), ("service", 1)],
    "lift_gate_ways_by_type_ordered": [("path", 0), ("road", 0), ("service", 1)],
    "top_ways_by_humps": [(10, 2), (12, 2), (13, 1)],
    "top_bike_start_places": [("Storgata", 3), ("Torget", 2), ("Tøyengata", 1)],
    "bike_stations_in_extract": [
        ("Storgata", "by the tram stop"),
        ("Storgata", "north side, by the bank"),
        ("Torget", "at the fountain"),
        ("Tøyengata", None),
    ],
}

"""Test the shape history of long, frequently edited ways against the reference SQL."""

import random
from datetime import UTC, datetime, timedelta

from kerbstone.catalog import get_reference_sql
from kerbstone.operators.joins import lookup_nodes
from kerbstone.plans.geometry import shape_history
from kerbstone.plans.geometry.queries import way_shape_history
from tests.support import assert_same_rows, node, run_sql, way, write_data_folder

SIZE = 200


def generate_edit_history():
    """Generate map tables and an edit log with out-of-order and simultaneous edits.

    Nodes are moved, moved back and deleted, while the ways that reference them are modified, deleted and created.
    """
    rng = random.Random(1)
    refs = [*range(SIZE), None, 9999, 0]
    changes = [
        (
            rng.randrange(hour, hour + 3),
            "node",
            rng.choice(["modify"] * 9 + ["delete"]),
            node(
                rng.choice([0, rng.randrange(SIZE)]),
                rng.choice([0.0, 0.1, 0.2, 99.0]),
                0.0,
                version=hour + 2,
            ),
        )
        for hour in range(900)
    ]
    changes += [
        (600, "way", "modify", way(1, refs, "name=Only a tag", version=2)),
        (700, "way", "modify", way(1, refs[50:], version=4)),
        (750, "way", "modify", way(1, refs[:9], version=3)),
        (300, "way", "delete", way(2, [], version=2)),
        (800, "way", "create", way(2, [0, 1], version=3)),
        (500, "way", "create", way(4, [1, 0])),
    ]
    start_time = datetime(2023, 1, 1, tzinfo=UTC)
    return {
        "map_nodes": [node(node_id, 0.0, node_id / 1000) for node_id in range(SIZE)],
        "map_ways": [way(1, refs), way(2, [0, 1]), way(3, [])],
        "map_edits": [
            {
                "node_refs": [],
                **element,
                "edit_id": edit_id,
                "kind": kind,
                "change_type": change_type,
            }
            | {"edited_at": start_time + timedelta(hours=hour)}
            for edit_id, (hour, kind, change_type, element) in enumerate(changes)
        ],
    }


def test_node_move_does_not_trigger_full_way_lookup(spark, tmp_path, monkeypatch):
    tables = generate_edit_history()
    lookup_counts = []

    def spy_lookup_nodes(refs_df, *args):
        lookup_counts.append(refs_df.count())
        return lookup_nodes(refs_df, *args)

    monkeypatch.setattr(shape_history, "lookup_nodes", spy_lookup_nodes)
    data_dir = write_data_folder(tmp_path, tables)
    assert_same_rows(
        way_shape_history(spark, data_dir),
        run_sql(data_dir, get_reference_sql(way_shape_history)),
    )
    assert 0 < sum(lookup_counts) < 3 * sum(map(len, tables.values()))

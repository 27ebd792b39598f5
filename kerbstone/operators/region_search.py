"""Per-task logic for `shortest_paths`: run a batch of searches over the arcs of one region."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slot indexes one (search, vertex) pair. Searches are chunked so that their slots fit in the CPU cache.
_SLOTS_AT_ONCE = 2**18
_NO_SEED = np.iinfo(np.int32).max


class _SearchState(NamedTuple):
    """Best distance, seed and predecessor link per slot, plus the minimum out-of-radius distance per seed."""

    distance: np.ndarray
    seed: np.ndarray
    link: np.ndarray
    just_beyond: np.ndarray


class _ContractedRegion:
    """A region contracted to its junctions and `required_vertices`. A link is a chain of arcs between two of them."""

    def __init__(
        self, arcs: pa.Table, directed: bool, required_vertices: np.ndarray | None
    ):
        ids, tails, heads, lengths = _simplify_arcs(arcs, directed)
        pairs = np.unique(
            np.minimum(tails, heads) * len(ids) + np.maximum(tails, heads)
        )
        neighbour_counts = np.bincount(
            np.concatenate(np.divmod(pairs, len(ids))), minlength=len(ids)
        )
        is_retained = (neighbour_counts > 2) | (
            required_vertices is None or np.isin(ids, required_vertices)
        )

        # A contracted vertex has at most two outgoing arcs, and a chain follows the one that is not a U-turn.
        next_arc = np.searchsorted(tails, heads)
        next_arc += np.append(heads, -1)[next_arc] == tails
        is_dead_end = np.append(tails, -1)[next_arc] != heads
        arc = np.flatnonzero(is_retained[tails])
        link = np.arange(len(arc))
        link_tails = tails[arc]
        link_heads = tails[arc]
        steps = []
        self.lengths = np.zeros(len(arc))
        while not steps or len(arc):
            steps.append((link, ids[heads[arc]]))
            self.lengths[link] += lengths[arc]
            is_complete = is_retained[heads[arc]]
            link_heads[link[is_complete]] = heads[arc[is_complete]]
            # A link into a dead end remains a harmless self-loop on its tail.
            is_active = ~is_complete & ~is_dead_end[arc]
            link = link[is_active]
            arc = next_arc[arc[is_active]]

        new_index = np.cumsum(is_retained) - 1
        self.vertices = ids[is_retained]
        self.size = int(is_retained.sum())
        self.passed = _build_list_array(steps)
        self.tails = new_index[link_tails]
        self.heads = new_index[link_heads]
        self.degrees = np.bincount(self.tails, minlength=self.size)
        self.links_end = np.cumsum(self.degrees)

    def in_chunks(
        self, table: pa.Table, search: str
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Split `table` by its `search` column into cache-sized chunks, yielding the rows and sorted search ids."""
        search_ids = np.unique(table[search])
        chunk_size = _SLOTS_AT_ONCE // self.size + 1
        for offset in range(0, len(search_ids), chunk_size):
            chunk = search_ids[offset : offset + chunk_size]
            yield table.filter(np.isin(table[search], chunk)), chunk

    def slots(
        self, search_ids: np.ndarray, search: np.ndarray, vertex: np.ndarray
    ) -> np.ndarray:
        """Return the slot of each `(search, vertex)` pair. `search_ids` must be sorted and contain every `search`."""
        return np.searchsorted(search_ids, search) * self.size + np.searchsorted(
            self.vertices, vertex
        )

    def search(
        self,
        seed_slots: np.ndarray,
        seed_distances: np.ndarray | float,
        radii: np.ndarray,
    ) -> _SearchState:
        """Relax links from `seed_slots` until convergence. Distance ties go to the lower seed index."""
        slot_count = (seed_slots.max() // self.size + 1) * self.size
        distance = np.full(slot_count, np.inf)
        seed = np.full(slot_count, _NO_SEED, np.int32)
        last_link = np.full(slot_count, -1, np.int32)
        distance[seed_slots], seed[seed_slots] = seed_distances, np.arange(
            len(seed_slots)
        )
        frontier, pruned = seed_slots, []
        while len(frontier):
            vertices = frontier % self.size
            fanout = self.degrees[vertices]
            source = np.repeat(frontier, fanout)
            link = np.arange(len(source)) + np.repeat(
                self.links_end[vertices] - np.cumsum(fanout), fanout
            )
            target = source - self.tails[link] + self.heads[link]
            tentative = distance[source] + self.lengths[link]

            no_worse = np.flatnonzero(tentative <= distance[target])
            link = link[no_worse]
            target = target[no_worse]
            tentative = tentative[no_worse]
            source_seed = seed[source[no_worse]]
            exceeds_radius = tentative > radii[source_seed]
            is_shorter = tentative < distance[target]
            pruned.append(
                (
                    target[exceeds_radius],
                    source_seed[exceeds_radius],
                    tentative[exceeds_radius],
                )
            )
            seed[target[is_shorter & ~exceeds_radius]] = _NO_SEED
            improved = np.flatnonzero(~exceeds_radius & (source_seed < seed[target]))
            link = link[improved]
            target = target[improved]
            tentative = tentative[improved]
            source_seed = source_seed[improved]

            np.minimum.at(distance, target, tentative)
            is_best = tentative == distance[target]
            np.minimum.at(seed, target[is_best], source_seed[is_best])
            is_best &= source_seed == seed[target]
            last_link[target[is_best]] = link[is_best]
            frontier = target[last_link[target] == link]
        target, source_seed, tentative = map(np.concatenate, zip(*pruned, strict=True))
        is_unreached = np.isinf(distance[target])
        min_pruned_distance = np.full(len(seed_slots), np.inf)
        np.minimum.at(
            min_pruned_distance, source_seed[is_unreached], tentative[is_unreached]
        )
        return _SearchState(distance, seed, last_link, min_pruned_distance)


def _simplify_arcs(arcs: pa.Table, directed: bool) -> tuple[np.ndarray, ...]:
    """Drop self-loops and keep the shortest of any parallel arcs.

    Returns the sorted vertex ids and the sorted arcs as tail indices, head indices and lengths.
    """
    tails, heads, lengths = (
        arcs[name].to_numpy() for name in ("tail", "head", "length_m")
    )
    ids, endpoints = np.unique(np.append(tails, heads), return_inverse=True)
    tails, heads = np.split(endpoints, 2)
    if not directed:
        tails, heads, lengths = endpoints, np.append(heads, tails), np.tile(lengths, 2)
    pairs, pair_indices = np.unique(
        (tails * len(ids) + heads)[tails != heads], return_inverse=True
    )
    min_lengths = np.full(len(pairs), np.inf)
    np.minimum.at(min_lengths, pair_indices, lengths[tails != heads])
    return ids, *np.divmod(pairs, len(ids)), min_lengths


def _build_list_array(steps: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Group `(list indices, values)` steps into one list per index, preserving step order."""
    list_indices, values = map(np.concatenate, zip(*steps, strict=True))
    offsets = np.append(0, np.cumsum(np.bincount(list_indices)))
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(list_indices, kind="stable")]
    )


def pack_cell(arcs: pa.Table) -> pa.Table:
    """Serialize one cell's `arcs` into a `(cell, arcs)` row. Opposite arcs are stored adjacently to compress better."""
    tails = arcs["tail"].to_numpy()
    heads = arcs["head"].to_numpy()
    sorted_arcs = arcs.drop_columns("cell").take(
        np.lexsort((tails, np.maximum(tails, heads), np.minimum(tails, heads)))
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, sorted_arcs.schema, options=options) as writer:
        writer.write_table(sorted_arcs)
    return pa.table({"cell": arcs["cell"][:1], "arcs": [sink.getvalue().to_pybytes()]})


def _unpack_arcs(cells: pa.Table, backward: bool) -> pa.Table:
    arcs = pa.concat_tables(
        pa.ipc.open_stream(cell).read_all()
        for cell in cells["arcs"].drop_null().to_pylist()
    )
    renames = {"tail": "head", "head": "tail"} if backward else {}
    return arcs.rename_columns([renames.get(name, name) for name in arcs.column_names])


def _resolve_aliases(vertices: pa.Array, arcs: pa.Table) -> pa.Array:
    """Replace each vertex with the `alias` of its incoming arcs, if they have one."""
    aliased_arcs = arcs.filter(pc.is_valid(arcs["alias"]))
    heads, aliases = (aliased_arcs[name].combine_chunks() for name in ("head", "alias"))
    return pc.coalesce(aliases.take(pc.index_in(vertices, value_set=heads)), vertices)


def advance(
    graph: pa.Table,
    requests: pa.Table,
    directed: bool,
    backward: bool,
    everywhere: bool,
) -> pa.Table:
    """Search from the seeds (`requests` with a non-null distance) and return the vertices they reach.

    Results cover the goals (the remaining requests), the exits (the rows of `graph` without arcs)
    and, if `everywhere` is set, all other vertices. Each result is its seed's row plus the vertex
    `reached` and its distance `reached_m`. A seed whose search was truncated by its radius also
    emits a row with a null vertex and the minimum pruned distance.
    """
    is_seed = pc.is_valid(requests["distance_m"])
    all_seeds = requests.filter(is_seed).sort_by(
        [("origin", "ascending"), ("vertex", "ascending")]
    )
    if not len(all_seeds):
        return _build_result_table(
            all_seeds, np.array([], np.int64), np.array([], np.float64)
        )
    all_goals = requests.filter(pc.invert(is_seed))
    exits = graph["exit"].drop_null()
    region = _ContractedRegion(
        _unpack_arcs(graph, backward),
        directed,
        None if everywhere else np.append(requests["vertex"], exits),
    )
    base_output_mask = everywhere | np.isin(region.vertices, exits)
    results = []
    for seeds, search_ids in region.in_chunks(all_seeds, "search"):
        seed_slots = region.slots(search_ids, seeds["search"], seeds["vertex"])
        state = region.search(
            seed_slots, seeds["distance_m"].to_numpy(), seeds["radius_m"].to_numpy()
        )
        goals = all_goals.filter(np.isin(all_goals["search"], search_ids))
        output_mask = np.tile(base_output_mask, len(search_ids))
        output_mask[region.slots(search_ids, goals["search"], goals["vertex"])] = True
        slots = np.flatnonzero(output_mask & np.isfinite(state.distance))
        truncated_seeds = np.flatnonzero(np.isfinite(state.just_beyond))
        distances = np.append(state.distance[slots], state.just_beyond[truncated_seeds])
        seed_rows = seeds.take(np.append(state.seed[slots], truncated_seeds))
        results.append(
            _build_result_table(
                seed_rows, region.vertices[slots % region.size], distances
            )
        )
    return pa.concat_tables(results)


def _build_result_table(
    seeds: pa.Table, vertices: np.ndarray, distances: np.ndarray
) -> pa.Table:
    """Append `reached` and `reached_m` to `seeds`, padding `vertices` with trailing nulls."""
    reached = pa.concat_arrays(
        [pa.array(vertices), pa.nulls(len(seeds) - len(vertices), pa.int64())]
    )
    return seeds.append_column("reached", reached).append_column(
        "reached_m", pa.array(distances)
    )


def trace(
    cells: pa.Table, all_legs: pa.Table, directed: bool, backward: bool
) -> pa.Table:
    """Add each leg's `path`: the vertices after `entry` on a shortest path through the region to `exit`."""
    if not len(all_legs):
        return all_legs.append_column("path", pa.array([], pa.list_(pa.int64())))
    arcs = _unpack_arcs(cells, backward)
    region = _ContractedRegion(
        arcs, directed, np.append(all_legs["entry"], all_legs["exit"])
    )
    results = []
    for legs, entries in region.in_chunks(all_legs, "entry"):
        slot = region.slots(entries, legs["entry"], legs["exit"])
        radii = np.zeros(len(entries))
        np.maximum.at(radii, slot // region.size, legs["length_m"].to_numpy() + 1)
        state = region.search(region.slots(entries, entries, entries), 0.0, radii)

        leg, steps = np.arange(len(legs)), []
        while len(leg):
            link = state.link[slot]
            steps.append((leg, link))
            leg = leg[link >= 0]
            slot = slot[link >= 0]
            link = link[link >= 0]
            slot += region.tails[link] - region.heads[link]
        # Each leg's link list starts with the -1 sentinel that ended backtracking, which contributes no vertices.
        links = _build_list_array(steps[::-1])
        link_vertices = region.passed.take(
            pc.if_else(pc.less(links.values, 0), None, links.values)
        )
        paths = pa.ListArray.from_arrays(
            link_vertices.offsets.take(links.offsets),
            _resolve_aliases(link_vertices.values, arcs),
        )
        results.append(legs.append_column("path", paths))
    return pa.concat_tables(results)

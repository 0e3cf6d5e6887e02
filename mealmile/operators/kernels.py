"""The NumPy routines that run inside tasks, each on a bounded share of the data.

The module travels with the tasks by value, so executors need not have the package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are computed in blocks that stay in the processor's cache.
_MAX_PAIRS_PER_BLOCK = 50_000

# Leeway on squared straight-line distances, so that rounding never rules out a site that ties.
TOLERANCE_KM2 = 1e-9

POSITION_COLUMNS = ("x", "y", "z", "lat", "lng")


def find_local_roots(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """For each run of about `max_edges` edges, every node's lowest-ranked connected node."""
    held, edge_count = [], 0
    for batch in batches:
        held.append(batch)
        edge_count += batch.num_rows
        if edge_count > max_edges:
            yield _find_roots(pa.Table.from_batches(held))
            held, edge_count = [], 0
    if held:
        yield _find_roots(pa.Table.from_batches(held))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    def both_ends(suffix):
        return np.concatenate(
            [edges[end + suffix].to_numpy() for end in ("src", "dst")]
        )

    ranks, first, index = np.unique(
        both_ends("_rank"), return_index=True, return_inverse=True
    )
    nodes, (left, right) = both_ends("")[first], np.split(index, 2)
    root = np.arange(len(nodes))
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, shortcut := root[root]):
            root = shortcut
    return pa.record_batch(
        {"node": nodes, "root": nodes[root], "root_rank": ranks[root]}
    )


def find_closest_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each point's other columns, with the `site_id` of its group's closest site and the `angle`.

    Rows come sorted by `group`, with the sites first, by id; points have no `site_id`.
    """
    held_group = None
    site_ids = np.empty(0, np.int64)
    sites = np.empty((0, len(POSITION_COLUMNS)))
    for batch in batches:
        groups = batch["group"].to_numpy()
        ids = batch["site_id"].fill_null(0).to_numpy()
        is_point = batch["site_id"].is_null().to_numpy(zero_copy_only=False)
        positions = np.column_stack(
            [batch[name].to_numpy() for name in POSITION_COLUMNS]
        )
        found = np.zeros_like(ids)
        angles = np.full(len(ids), np.nan)
        cuts = (
            np.flatnonzero(
                (groups[1:] != groups[:-1]) | (is_point[1:] != is_point[:-1])
            )
            + 1
        )
        for run in np.split(np.arange(len(ids)), cuts):
            if groups[run[0]] != held_group:
                held_group = groups[run[0]]
                site_ids = site_ids[:0]
                sites = sites[:0]
            if not is_point[run[0]]:
                site_ids = np.append(site_ids, ids[run])
                sites = np.vstack([sites, positions[run]])
            elif len(sites):
                best, angles[run] = _argmin_distance(positions[run], sites)
                found[run] = site_ids[best]
        answers = batch.drop_columns(["group", *POSITION_COLUMNS, "site_id"])
        for name, values in (("site_id", found), ("angle", angles)):
            answers = answers.append_column(
                name, pa.array(values, mask=np.isnan(angles))
            )
        yield answers.filter(is_point)


def _argmin_distance(
    points: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's first closest site and the angle between them at the earth's centre.

    Straight lines pick the finalists and the haversine decides. Differences in degrees are rounded
    back to the decimals they came from, so that mirrored sites tie exactly.
    """
    near_points = points[:, :3] - sites[0, :3]
    near_sites = sites[:, :3] - sites[0, :3]
    norms = (near_sites**2).sum(axis=1)
    block_size = _MAX_PAIRS_PER_BLOCK // len(sites) + 1
    finalists = []
    for start in range(0, len(points), block_size):
        scores = norms - 2 * near_points[start : start + block_size] @ near_sites.T
        is_finalist = scores <= scores.min(axis=1, keepdims=True) + TOLERANCE_KM2
        finalists.append(np.flatnonzero(is_finalist) + start * len(sites))
    point, site = np.divmod(np.concatenate(finalists), len(sites))
    north, east = (
        np.sin(np.radians(np.round(points[point, 3:] - sites[site, 3:], 10)) / 2).T ** 2
    )
    narrowing = np.cos(np.radians(points[point, 3])) * np.cos(
        np.radians(sites[site, 3])
    )
    haversines = north + narrowing * east
    best = np.lexsort((site, haversines, point))[np.unique(point, return_index=True)[1]]
    return site[best], 2 * np.arcsin(np.sqrt(haversines[best]))


def conjugate_gradients(
    equations: pa.Table, tolerance: float, max_steps: int
) -> pa.Table:
    """Solve equations laid out as `linear.solve_symmetric` takes them."""
    on_diagonal = pc.equal(equations["row"], equations["col"])
    unknowns = equations.filter(on_diagonal)
    couplings = equations.filter(pc.invert(on_diagonal))
    rows, cols = (
        pc.index_in(couplings[end], unknowns["row"]).to_numpy()
        for end in ("row", "col")
    )
    weights = couplings["value"].to_numpy()
    diagonal = unknowns["value"].to_numpy()

    def multiply(vector):
        upper = np.bincount(rows, weights * vector[cols], len(vector))
        lower = np.bincount(cols, weights * vector[rows], len(vector))
        return diagonal * vector + upper + lower

    solution = np.zeros(len(diagonal))
    residual = unknowns["target"].to_numpy()
    direction = residual / diagonal
    energy = residual @ direction
    enough = tolerance * np.abs(direction).max()
    for _ in range(max_steps):
        if np.abs(residual / diagonal).max() <= enough:
            return pa.table({"row": unknowns["row"], "solution": solution})
        image = multiply(direction)
        step = energy / (direction @ image)
        solution = solution + step * direction
        residual = residual - step * image
        previous_energy = energy
        energy = residual @ (residual / diagonal)
        direction = residual / diagonal + energy / previous_energy * direction
    raise ArithmeticError(f"No solution within {max_steps} steps")

"""Compute fault-date overlaps between two tiles of systems using a dense matrix."""

import numpy as np
import pyarrow as pa


def compute_tile_overlaps(events: pa.Table, min_dates: int) -> pa.Table:
    """Return each overlapping node's total neighbor weight and the minimum node ID in its connected component.

    ``events`` has one row per fault event, with its ``day`` and its members in the ``left`` and ``right`` tiles.
    """
    events = events.sort_by("day")
    left_nodes, left_weights, left_members = _index_members(events["left"])
    right_nodes, right_weights, right_members = _index_members(events["right"])

    shape = (len(left_nodes), len(right_nodes))
    shared_date_counts = np.zeros(shape, np.int32)
    last_shared_day = np.full(shape, np.iinfo(np.int32).min, np.int32)
    for day, rows, columns in zip(
        events["day"].to_numpy(), left_members, right_members
    ):
        cells = np.ix_(rows, columns)
        shared_date_counts[cells] += last_shared_day[cells] != day
        last_shared_day[cells] = day
    adjacency = shared_date_counts >= min_dates

    left_labels, right_labels = _propagate_min_labels(
        adjacency, left_nodes, right_nodes
    )
    tile_results = [
        pa.table(
            {
                "node": left_nodes,
                "leader": left_labels,
                "overlaps": adjacency @ right_weights,
            }
        )
    ]
    if events["left_tile"][0] != events["right_tile"][0]:
        tile_results.append(
            pa.table(
                {
                    "node": right_nodes,
                    "leader": right_labels,
                    "overlaps": left_weights @ adjacency,
                }
            )
        )
    result = pa.concat_tables(tile_results)
    return result.filter(result["overlaps"].to_numpy() > 0)


def _index_members(
    members: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a tile's distinct nodes, their weights, and each event's members as indices into those nodes."""
    member_lists = members.combine_chunks()
    entries = member_lists.flatten()
    nodes, first_indices, node_indices = np.unique(
        entries.field("node").to_numpy(), return_index=True, return_inverse=True
    )
    end_offsets = np.cumsum(member_lists.value_lengths().to_numpy())
    return (
        nodes,
        entries.field("weight").to_numpy()[first_indices],
        np.split(node_indices, end_offsets[:-1]),
    )


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label along the edges of a bipartite graph until convergence."""
    while True:
        next_left = np.minimum(
            left, np.where(adjacency, right[None, :], left[:, None]).min(axis=1)
        )
        next_right = np.minimum(
            right, np.where(adjacency, next_left[:, None], right[None, :]).min(axis=0)
        )
        if np.array_equal(next_left, left) and np.array_equal(next_right, right):
            return left, right
        left, right = next_left, next_right

"""Local peeling of one block of triangles, run by a single task in each truss decomposition pass."""

import numpy as np
import pandas as pd


def converge_block(
    triangles: pd.DataFrame, totals: pd.DataFrame, lowest: int
) -> pd.DataFrame:
    """Lower the block's triangle levels until they converge, holding other blocks' levels fixed.

    ``totals`` holds the triangle counts across all blocks per shared edge and level. Triangles
    whose level falls below ``lowest`` are dropped.
    """
    vertices = triangles[["a", "b", "c"]].to_numpy()
    src = vertices[:, [0, 0, 1]].ravel()
    dst = vertices[:, [1, 2, 2]].ravel()
    edge_ids = _factorize_pairs(
        np.concatenate([np.minimum(src, dst), totals["u"].to_numpy(np.int64)]),
        np.concatenate([np.maximum(src, dst), totals["v"].to_numpy(np.int64)]),
    )
    triangle_edges = edge_ids[: len(src)].reshape(-1, 3)
    shared_edges = edge_ids[len(src) :]
    is_shared = np.isin(triangle_edges, shared_edges)
    old_levels = triangles["level"].to_numpy(np.int64)

    local_deductions = pd.DataFrame(
        {
            "edge": triangle_edges[is_shared],
            "level": old_levels[is_shared.nonzero()[0]],
            "total": -1,
        }
    )
    global_support = totals[["level", "total"]].assign(edge=shared_edges)
    external_support = (
        pd.concat([global_support, local_deductions])
        .groupby(["level", "edge"], as_index=False)["total"]
        .sum()
    )

    new_levels = _peel_triangles(
        triangle_edges,
        old_levels,
        external_support[external_support["total"] > 0],
        lowest,
    )
    # Every triangle supports itself at level 1, so a level-1 triangle cannot affect other blocks.
    shared_sides = (is_shared @ [1, 2, 4]) * (new_levels > 1)
    return triangles.assign(level=new_levels, shared_sides=shared_sides)[
        new_levels >= lowest
    ]


def _factorize_pairs(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(u, v)`` pair as a dense, zero-based ID."""
    return pd.factorize(pd.factorize(u)[0] * len(v) + pd.factorize(v)[0])[0]


def _peel_triangles(
    triangle_edges: np.ndarray,
    upper_bounds: np.ndarray,
    external_support: pd.DataFrame,
    lowest: int,
) -> np.ndarray:
    """Return the highest level, up to its bound, at which each triangle survives peeling, or 0 if below
    ``lowest``. ``external_support`` must be sorted by level; each row applies up to its own level.
    """
    local_support = np.bincount(triangle_edges.ravel())
    triangles_by_edge = np.argsort(triangle_edges.ravel()) // 3
    edge_offsets = np.cumsum(local_support) - local_support
    ext_levels, ext_edges, ext_totals = (
        external_support[name].to_numpy(np.int64) for name in external_support
    )

    support = local_support.copy()
    np.add.at(support, ext_edges, ext_totals)
    levels = np.zeros_like(upper_bounds)
    is_active = np.ones(len(upper_bounds), bool)
    remaining = np.arange(len(upper_bounds))
    level = lowest
    n_expired = 0
    while True:
        newly_expired = slice(n_expired, np.searchsorted(ext_levels, level))
        np.subtract.at(support, ext_edges[newly_expired], ext_totals[newly_expired])
        n_expired = newly_expired.stop

        max_levels = np.minimum(
            upper_bounds[remaining], support[triangle_edges[remaining]].min(axis=1)
        )
        to_remove = remaining[max_levels < level]
        while len(to_remove):
            is_active[to_remove] = False
            affected_edges, decrements = np.unique(
                triangle_edges[to_remove], return_counts=True
            )
            support[affected_edges] -= decrements
            unsupported_edges = affected_edges[support[affected_edges] < level]
            segment_ends = np.cumsum(local_support[unsupported_edges])
            gather_offsets = np.repeat(
                edge_offsets[unsupported_edges]
                + local_support[unsupported_edges]
                - segment_ends,
                local_support[unsupported_edges],
            )
            affected_triangles = triangles_by_edge[
                np.arange(len(gather_offsets)) + gather_offsets
            ]
            to_remove = np.unique(affected_triangles[is_active[affected_triangles]])

        remaining = remaining[is_active[remaining]]
        if not len(remaining):
            return levels
        # Skip ahead: no triangle can be removed up to the minimum bound, support or external level.
        stable_level = min(
            upper_bounds[remaining].min(),
            support[triangle_edges[remaining]].min(),
            *ext_levels[n_expired:][:1]
        )
        levels[remaining] = stable_level
        level = stable_level + 1

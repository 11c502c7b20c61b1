"""Numerical kernels that the models run on executors, each on one bounded group of rows.

The module is pickled by value with each task, so executors need NumPy and Arrow installed but
not this package.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block has converged when its squared residual falls to this fraction of its initial value.
_BLOCK_TOLERANCE = 1e-30


def compute_correlations(histories: pa.Table, min_dates: int) -> pa.Table:
    """Compute Pearson correlations over common dates, within one target block or between two."""
    histories = histories.sort_by("target_currency")
    targets, (_, matrix) = histories["target_currency"], _build_change_matrix(histories)
    observations = np.zeros((len(targets), len(targets)), dtype=np.int64)
    correlation = np.full(observations.shape, np.nan)
    for row in range(len(targets) - 1):
        later_rows = slice(row + 1, None)
        overlap_mask = ~np.isnan(matrix[row]) & ~np.isnan(matrix[later_rows])
        x = _center_rows(matrix[row], overlap_mask)
        y = _center_rows(matrix[later_rows], overlap_mask)
        denom = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        observations[row, later_rows] = overlap_mask.sum(axis=1)
        np.divide(
            (x * y).sum(axis=1),
            denom,
            out=correlation[row, later_rows],
            where=denom > 0,
        )
    if histories["first_block"][0] != histories["last_block"][0]:
        block_ids = histories["block"].to_numpy()
        observations[block_ids[:, None] == block_ids] = 0
    a, b = np.nonzero(observations >= max(min_dates, 1))
    return pa.table(
        {
            "base_currency": pa.repeat(histories["base_currency"][0], len(a)),
            "target_a": targets.take(a),
            "target_b": targets.take(b),
            "observations": observations[a, b],
            "correlation": pa.array(
                np.clip(correlation[a, b], -1, 1), from_pandas=True
            ),
        }
    )


def _center_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center each row over the entries selected by `mask`, setting the rest to zero.

    Subtracting the row maximum first ensures that a constant row becomes exactly zero.
    """
    row_max = np.where(mask, values, -np.inf).max(axis=1, keepdims=True)
    shifted = np.where(mask, values - row_max, 0.0)
    mean = shifted.sum(axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    return np.where(mask, shifted - mean, 0.0)


def leading_factor(histories: pa.Table) -> pa.Table:
    """Compute the first principal component of one base's changes.

    A target's loading is the dot product of its changes and `weights`, which has one entry per
    day starting at `first_day`. Returns an empty table if there is only one target.
    """
    days, matrix = _build_change_matrix(histories, absent=0.0)
    centered = matrix - matrix.mean(axis=1, keepdims=True)
    _, singular_values, right_vectors = np.linalg.svd(centered, full_matrices=False)
    weights = np.zeros(days[-1] - days[0] + 1)
    weights[days - days[0]] = right_vectors[0] / singular_values[0]
    factor = pa.table(
        {
            "base_currency": histories["base_currency"][:1],
            "first_day": days[:1],
            "weights": [weights],
            "explained_share": [singular_values[0] ** 2 / (singular_values**2).sum()],
        }
    )
    return factor if len(histories) > 1 else factor.slice(0, 0)


def triangular_factor(histories: pa.Table) -> pa.Table:
    """Return the R factor of a block's QR decomposition, formatted as change histories.

    The output rows reuse the currency codes of the block's first rows as placeholder keys.
    """
    days, matrix = _build_change_matrix(histories, absent=0.0)
    r_factor = np.linalg.qr(matrix, mode="r")
    entries = pa.StructArray.from_arrays(
        [np.tile(days, len(r_factor)), r_factor.ravel()], ["day", "change"]
    )
    offsets = pa.array(np.arange(len(r_factor) + 1) * len(days), pa.int32())
    keys = histories.select(["base_currency", "target_currency"]).slice(
        0, len(r_factor)
    )
    return keys.append_column("moves", pa.ListArray.from_arrays(offsets, entries))


def _build_change_matrix(
    histories: pa.Table, absent: float = np.nan
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a change matrix with one row per history.

    Missing entries are filled with `absent`.
    """
    change_lists = histories["moves"].combine_chunks()
    day, change = (
        field.to_numpy(zero_copy_only=False)
        for field in change_lists.flatten().flatten()
    )
    days, col_indices = np.unique(day, return_inverse=True)
    matrix = np.full((len(change_lists), len(days)), absent)
    matrix[change_lists.value_parent_indices().to_numpy(), col_indices] = change
    return days, matrix


def solve_block(
    unknowns: pa.Table, entries: pa.Table, steps_per_unknown: int
) -> pa.Table:
    """Solve one block's Laplacian system with `residual` as the right-hand side, adding `probe`."""
    codes = unknowns["code"].combine_chunks()
    row_idx, col_idx = (
        pc.index_in(entries[name], codes).to_numpy() for name in ("code", "other")
    )
    degree = np.bincount(
        row_idx, entries["weight"].to_numpy() * (row_idx == col_idx), len(codes)
    )
    edges = row_idx[row_idx < col_idx], col_idx[row_idx < col_idx]
    solution = _solve_laplacian(
        degree, edges, unknowns["residual"].to_numpy(), steps_per_unknown
    )
    return unknowns.append_column("probe", pa.array(solution))


def solve_date(quotes: pa.Table, anchor: str, steps_per_unknown: int) -> pa.Table:
    """Compute one date's least-squares `log_value` for every other code connected to `anchor`."""
    endpoints = pa.concat_arrays(
        [*quotes["base_currency"].chunks, *quotes["target_currency"].chunks]
    )
    endpoints = endpoints.dictionary_encode()
    codes = endpoints.dictionary
    node_ids = endpoints.indices.to_numpy().astype(np.intp)
    base, target = node_ids.reshape(2, -1)
    is_anchor = pc.equal(codes, anchor).to_numpy(zero_copy_only=False)
    component = _label_components(len(codes), base, target)
    is_unknown = np.isin(component, component[is_anchor]) & ~is_anchor

    log_rates = np.log(quotes["exchange_rate"].to_numpy())
    connects_unknowns = is_unknown[base] & is_unknown[target]
    rhs = np.bincount(target, log_rates, len(codes)) - np.bincount(
        base, log_rates, len(codes)
    )
    edges = base[connects_unknowns], target[connects_unknowns]
    log_values = _solve_laplacian(
        np.bincount(node_ids), edges, rhs * is_unknown, steps_per_unknown
    )[is_unknown]
    dates = pa.repeat(quotes["date"][0], len(log_values))
    return pa.table(
        {"date": dates, "code": codes.filter(is_unknown), "log_value": log_values}
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _solve_laplacian(
    degree: np.ndarray,
    edges: tuple[np.ndarray, np.ndarray],
    residual: np.ndarray,
    steps_per_unknown: int,
) -> np.ndarray:
    """Solve a Laplacian system by Jacobi-preconditioned conjugate gradients.

    Memory use is linear in the number of edges. Returns all NaN if the solver does not converge.
    """
    (src, dst), num_nodes = edges, len(degree)
    solution = np.zeros(num_nodes)
    direction = residual / degree
    norm_sq = residual @ direction
    threshold = norm_sq * _BLOCK_TOLERANCE
    for _ in range(num_nodes * steps_per_unknown):
        if not norm_sq > threshold:
            break
        matvec = degree * direction - np.bincount(src, direction[dst], num_nodes)
        matvec -= np.bincount(dst, direction[src], num_nodes)
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        preconditioned = residual / degree
        previous_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / previous_norm_sq * direction
    return solution if norm_sq <= threshold else np.full(num_nodes, np.nan)

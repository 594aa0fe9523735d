"""Two numeric kernels that run on executors over Arrow batches.

This module is pickled by value, so executors need NumPy and PyArrow but not this library.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n double, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component within one partition."""
    batches = list(batches)
    if not batches:
        return
    sources, targets = pa.Table.from_batches(batches).columns
    nodes = pa.chunked_array(sources.chunks + targets.chunks).unique().sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in (sources, targets)
    )

    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def compute_pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's count, means and centred sums for each ordered pair of double columns.

    Each pair uses only the rows where both values are finite.
    """
    moments = None
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for finite, row_indices in _group_by_finite_mask(values):
            block = _compute_dense_moments(
                np.where(finite[:, None], values[:, row_indices], 0.0)
            )
            block = np.where(np.outer(finite, finite), block, 0.0)
            moments = block if moments is None else _merge_moments(moments, block)
    if moments is not None:
        n, mean, squares, products = moments
        columns = [*np.indices(n.shape), n, mean, mean.T, squares, squares.T, products]
        names = [field.split()[0] for field in PAIR_MOMENTS_SCHEMA.split(", ")]
        yield pa.record_batch([column[n > 0] for column in columns], names)


def _group_by_finite_mask(
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group rows by their finite-value mask, so that each group needs one matrix product."""
    finite = np.isfinite(values)
    bitmasks = np.packbits(finite, axis=0)
    order = np.lexsort(bitmasks)
    starts = np.flatnonzero(np.diff(bitmasks[:, order]).any(axis=0)) + 1
    for row_indices in np.split(order, starts):
        if len(row_indices):
            yield finite[:, row_indices[0]], row_indices


def _compute_dense_moments(values: np.ndarray) -> np.ndarray:
    """Return square matrices of counts, means, and centred sums of squares and products.

    Entry (a, b) describes column a when paired with column b.
    """
    # Shifting by the first value makes the variance of a constant column exactly zero.
    shift = values[:, :1]
    deviations = values - shift
    shifted_mean = deviations.mean(axis=1, keepdims=True)
    deviations -= shifted_mean
    products = deviations @ deviations.T
    moments = (
        values.shape[1],
        shift + shifted_mean,
        products.diagonal()[:, None],
        products,
    )
    return np.array(np.broadcast_arrays(*moments))


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n = left[0] + right[0]
    right_weight = np.divide(right[0], n, out=np.zeros_like(n), where=n > 0)
    delta = right[1] - left[1]
    weighted_delta = delta * left[0] * right_weight
    return np.array(
        [
            n,
            left[1] + delta * right_weight,
            left[2] + right[2] + weighted_delta * delta,
            left[3] + right[3] + weighted_delta * delta.T,
        ]
    )

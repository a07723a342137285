"""All-pairs cosine similarity search within a tile, using int8 dot products with rigorous error bounds.

A unit vector is represented as ``scale * codes + residual``, where ``error`` is the L2 norm of the residual. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds the scaled dot product of their codes by at most
``(1 + error_a) * (1 + error_b) - 1``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_CODE = 127
# Allows for rounding error in the bound itself, which is evaluated in single precision.
_ROUNDING_TOLERANCE = 1e-5
_PRODUCTS_PER_BLOCK = 1 << 19
_VALUES_PER_RECOMPUTATION = 1 << 17


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled by exact powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> QuantisedVectors:
        unit_vectors = l2_normalize_rows(matrix)
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
        )
        return cls(codes, scales, errors.astype(np.float32))


def cosine_upper_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield upper bounds on pairwise cosine similarity in row blocks, as ``(row offset in left, bounds)``."""
    # NumPy's fast matmul needs floats, which sum integers exactly as long as the totals fit in the mantissa.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    )
    right_transposed = right.codes.astype(exact_dtype).T
    block_rows = _PRODUCTS_PER_BLOCK // len(right.codes) + 1
    for start in range(0, len(left.codes), block_rows):
        codes, scales, errors = (field[start : start + block_rows] for field in left)
        upper_bounds = codes.astype(exact_dtype) @ right_transposed
        upper_bounds *= np.outer(scales, right.scales)
        upper_bounds += np.outer(1 + errors, 1 + right.errors)
        upper_bounds -= 1 - _ROUNDING_TOLERANCE
        yield start, upper_bounds


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray | None, threshold: float
) -> Iterator[np.ndarray]:
    """Yield blocks of row index pairs with cosine >= ``threshold``. If ``right`` is None, self-join ``left``."""
    other = left if right is None else right
    chunk_size = _VALUES_PER_RECOMPUTATION // left.shape[1] + 1
    left_sq_norms = np.vecdot(left, left)
    other_sq_norms = np.vecdot(other, other)
    for start, upper_bounds in cosine_upper_bounds(
        QuantisedVectors.of(left), QuantisedVectors.of(other)
    ):
        pairs = np.array(
            np.divmod(np.flatnonzero(upper_bounds >= threshold), len(other))
        ) + [[start], [0]]
        pairs = pairs[:, pairs[0] < pairs[1]] if right is None else pairs
        is_similar = np.empty(pairs.shape[1], bool)
        for offset in range(0, len(is_similar), chunk_size):
            a, b = pairs[:, offset : offset + chunk_size]
            cosines = np.vecdot(left[a], other[b]) / np.sqrt(
                left_sq_norms[a] * other_sq_norms[b]
            )
            is_similar[offset : offset + chunk_size] = cosines >= threshold
        yield pairs[:, is_similar]

"""Sort keys on multiple shifted Hilbert curves for approximate maximum inner product search.

The problem reduces to nearest-neighbour search by adding a component that gives all indexed vectors
the same norm, and scaling each query to that norm (Bachrach et al., 2014). Each curve uses its own
projection of the resulting sphere and its own offset, so neighbours that are far apart on one
curve stay close on another (Liao, Lopez and Leutenegger, 2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= (low_mask * is_set) | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray-coded Hilbert index; decode it to binary.
    for stride in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> stride
    return keys


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    """Map to unit vectors such that a smaller distance to a query means a larger inner product."""
    # Divide by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(vectors).max(axis=1)
    norms = max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
    scaled = vectors / np.where(is_query, norms, radius)[:, None]
    extra_component = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component])


@dataclass(frozen=True)
class CurveProjections:
    """Affine maps from the sphere to the unit cube, one per Hilbert curve."""

    radius: float
    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        num_curves: int,
        num_axes: int,
        seed: int,
    ) -> CurveProjections:
        """Fit random orthogonal axes, biased towards the high-variance directions of ``sample``."""
        points = _project_to_unit_sphere(sample, np.zeros(len(sample), bool), radius)
        centre = points.mean(axis=0)
        rng = np.random.default_rng(seed)
        centred = points - centre
        random_weights = rng.normal(
            size=(num_curves, len(points), min(num_axes, points.shape[1], KEY_BITS))
        )
        directions, _ = np.linalg.qr(centred.T @ random_weights)
        # Six standard deviations span half the cube, leaving the other half for the shift.
        max_stds = (centred @ directions).std(axis=1).max(axis=1).clip(min=1e-9)
        projections = directions / (12 * max_stds[:, None, None])
        shifts = rng.uniform(0.25, 0.75, size=(num_curves, projections.shape[2]))
        return cls(radius, projections, shifts - centre @ projections)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per vector and one column per curve."""
        points = _project_to_unit_sphere(vectors, is_query, self.radius)
        bits = min(KEY_BITS // self.projections.shape[2], 20)
        cube_coords = points @ self.projections + self.offsets[:, None, :]
        cells = np.clip(cube_coords * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
        return np.column_stack(
            [compute_hilbert_keys(curve_cells, bits) for curve_cells in cells]
        )

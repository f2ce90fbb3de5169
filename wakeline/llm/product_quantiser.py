"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets

_NUM_CODEWORDS = 256
_CODEBOOK_SAMPLE_SIZE = 8192
_CALIBRATION_SAMPLE_SIZE = 2048
_K_MEANS_ITERATIONS = 8
_MAX_DISTANCES_PER_BATCH = 1 << 20
_BOUNDARY_TOLERANCE = 1e-6
_LOOKUP_TOLERANCE = 1e-3
_MIN_SUBSPACES = 16
_MAX_SUBSPACE_DIM = 8


def choose_num_subspaces(width: int) -> int:
    """Return a subspace count that gives at least one bit per dimension. Coarser codes are too lossy to prune any pair."""
    return max(_MIN_SUBSPACES, math.ceil(width / _MAX_SUBSPACE_DIM))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow, leaving zero rows unchanged."""
    scaled = matrix / np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True),
        np.finfo(matrix.dtype).smallest_subnormal,
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm."""
    return (centroids * centroids).sum(axis=1) - points @ (2 * centroids.T)


def _split_into_batches(points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Split the points into batches small enough to compare with all centroids at once."""
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(centroids))
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.concatenate(
        [
            _shifted_squared_distances(batch, centroids).argmin(axis=1)
            for batch in _split_into_batches(points, centroids)
        ]
    )


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids. The points must be shuffled, as the first ones are used for initialisation."""
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are too similar to an earlier one, as they would split a near-duplicate group across many lists."""
    directions = normalise_rows(centroids)
    return centroids[
        [
            not (directions[:row] @ directions[row] >= threshold).any()
            for row in range(len(centroids))
        ]
    ]


def _calibrate_margin(
    held_out: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> float:
    """Return the smallest margin that achieves ``recall`` for pairs exactly at the threshold, probing from either side.

    The points must be held out from centroid training, as training points lie further from list boundaries.
    Synthetic neighbours are offset along differences between points, the directions in which boundaries are crossed.
    """
    rng = np.random.default_rng(0)
    points = np.resize(held_out, (_CALIBRATION_SAMPLE_SIZE, held_out.shape[1]))
    sample_indices = rng.integers(len(held_out), size=len(points))
    shifts = (
        held_out[sample_indices]
        - held_out[sample_indices - rng.integers(1, len(held_out), len(points))]
    )
    orthogonal = normalise_rows(
        shifts - (shifts * points).sum(axis=1, keepdims=True) * points
    )
    neighbours = threshold * points + math.sqrt(1 - threshold**2) * orthogonal

    point_centroids = centroids[find_nearest_centroids(points, centroids)]
    neighbour_centroids = centroids[find_nearest_centroids(neighbours, centroids)]
    normals = normalise_rows(neighbour_centroids - point_centroids)
    midpoints = (point_centroids + neighbour_centroids) / 2
    required_margins = np.minimum(
        ((midpoints - points) * normals).sum(axis=1),
        ((neighbours - midpoints) * normals).sum(axis=1),
    )
    return max(0.0, float(np.quantile(required_margins, recall, method="higher")))


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model: inverted list centroids (``centres``), a codebook per residual subspace, and a probe ``margin``.

    The *boundary* between two lists is the hyperplane halfway between their centroids. A point probes every list
    whose boundary with its assigned list is within the margin. Two points in different lists lie on opposite sides
    of that boundary, so one is at most half their distance from it. A margin of half the maximum match distance
    therefore guarantees full recall.
    """

    centres: np.ndarray
    codebooks: list[np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        num_subspaces: int,
        threshold: float,
        recall: float,
    ) -> ProductQuantiser:
        """Fit on shuffled unit vectors to find pairs with a cosine similarity of at least ``threshold``.

        The margin guarantees full recall, unless ``recall`` is below 1 and the sample is large enough for calibration.
        """
        sample = sample.astype(np.float32)
        num_held_out = min(_CALIBRATION_SAMPLE_SIZE, len(sample) // 4)
        if (num_held_out - 1) * (1 - recall) < 1:
            centroids = _deduplicate_centroids(
                _fit_k_means(sample, num_lists), threshold
            )
            margin = math.sqrt(2 - 2 * threshold) / 2
        else:
            centroids = _deduplicate_centroids(
                _fit_k_means(sample[:-num_held_out], num_lists), threshold
            )
            margin = _calibrate_margin(
                sample[-num_held_out:], centroids, threshold, recall
            )
        points = sample[-_CODEBOOK_SAMPLE_SIZE:]
        residuals = points - centroids[find_nearest_centroids(points, centroids)]
        subspaces = np.array_split(
            residuals, min(num_subspaces, sample.shape[1]), axis=1
        )
        codebooks = [
            _fit_k_means(np.ascontiguousarray(subvectors), _NUM_CODEWORDS)
            for subvectors in subspaces
        ]
        return cls(centroids, codebooks, margin)

    def _subspaces(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals.astype(np.float32), len(self.codebooks), axis=1),
            self.codebooks,
        )

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list ids each point probes, assigned list first, as flat values and per-point offsets."""
        centroids = self.centres.astype(np.float64)
        probe_ids = []
        counts = []
        for batch in _split_into_batches(points, centroids):
            shifted_distances = _shifted_squared_distances(batch, centroids)
            nearest = shifted_distances.argmin(axis=1)
            squared_centroid_distances = _shifted_squared_distances(
                centroids[nearest], centroids
            ) + np.square(centroids[nearest]).sum(axis=1, keepdims=True)
            max_excess = (
                2 * self.margin * np.sqrt(np.maximum(squared_centroid_distances, 0))
                + _BOUNDARY_TOLERANCE
            )
            within_margin = (
                shifted_distances - shifted_distances.min(axis=1, keepdims=True)
                <= max_excess
            )
            within_margin[np.arange(len(batch)), nearest] = False
            num_extra_probes = within_margin.sum(axis=1)
            probe_ids.append(
                np.insert(
                    np.nonzero(within_margin)[1],
                    lengths_to_offsets(num_extra_probes)[:-1],
                    nearest,
                ).astype(np.int32)
            )
            counts.append(num_extra_probes + 1)
        return np.concatenate(probe_ids), lengths_to_offsets(np.concatenate(counts))

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ codes within its assigned list, and its L2 reconstruction error."""
        codes, squared_error = [], 0
        for subvectors, codebook in self._subspaces(points - self.centres[list_ids]):
            codes.append(find_nearest_centroids(subvectors, codebook))
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from encoded list members (rows) to exact queries (columns), with one lookup per subspace."""
        residuals = queries - self.centres[list_id]
        distances = np.tile(
            np.square(residuals).sum(axis=1).astype(np.float32), (len(codes), 1)
        )
        for (subvectors, codebook), code in zip(self._subspaces(residuals), codes.T):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table[code]
        return distances

    def shortlist(
        self,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        queries: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return a member-by-query mask of the pairs that could reach the cosine threshold, allowing for reconstruction error."""
        search_radius = math.sqrt(2 - 2 * threshold) + errors
        return (
            self.squared_distances(list_id, codes, queries)
            <= np.square(search_radius)[:, None] + _LOOKUP_TOLERANCE
        )

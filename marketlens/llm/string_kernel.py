"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM using the Nystroem approximation."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import combinations
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    code_points,
    get_string_buffers,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
)

FEATURE_BITS = 22

_GAP_BITS = 4
_CHUNK_BYTES = 16_000
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over common subsequences of `length` characters, normalised to 1 for equal strings.

    An occurrence may skip up to `max_gaps` characters, and each skip multiplies its weight by `decay`.
    Start and end markers count as characters. Subsequences are hashed to `FEATURE_BITS` bits.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.7

    def __post_init__(self) -> None:
        if (
            self.length < 2
            or not 0 <= self.max_gaps < 1 << _GAP_BITS
            or not 0 < self.decay <= 1
        ):
            raise ValueError(
                "length must be at least 2, max_gaps from 0 to 15, and decay above 0 and at most 1."
            )

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit feature vectors as (row, feature, weight) arrays. The kernel is their inner product."""
        delimited = pc.binary_join_element_wise("\x02", strings, "\x03", "")
        chars = code_points(get_string_buffers(delimited)[0])
        lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
        hashes_by_position = [
            mix64(chars + (position << 21)) for position in range(self.length)
        ]
        row_bits = parent_indices(lengths) << FEATURE_BITS
        remaining_chars = -concat_ranges(-lengths, lengths)
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(remaining_chars > offsets[-1])
            hashes = sum(
                char_hashes[starts + offset]
                for char_hashes, offset in zip(hashes_by_position, (0, *offsets))
            )
            packed_keys = row_bits[starts] | (hashes >> 64 - FEATURE_BITS).view(
                np.int64
            )
            occurrences.append(packed_keys << _GAP_BITS | offsets[-1] + 1 - self.length)
        ordered = np.sort(np.concatenate(occurrences))
        run_starts = np.flatnonzero(run_start_mask(ordered >> _GAP_BITS))
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gaps + 1))[
                ordered & (1 << _GAP_BITS) - 1
            ],
            run_starts,
        )
        packed_keys = ordered[run_starts] >> _GAP_BITS
        row = packed_keys >> FEATURE_BITS
        feature = packed_keys & (1 << FEATURE_BITS) - 1
        return row, feature, weights / np.sqrt(np.bincount(row, weights * weights))[row]

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `strings` and `landmarks`."""
        column, landmark_features, landmark_weights = self.features(landmarks)
        feature_order = np.argsort(landmark_features)
        values = np.zeros((len(strings), len(landmarks)))
        for chunk in slice_by_bytes(strings, _CHUNK_BYTES // 4):
            row, feature, weights = self.features(strings[chunk])
            starts, ends = (
                np.searchsorted(landmark_features, feature, side, feature_order)
                for side in ("left", "right")
            )
            string_entries = parent_indices(ends - starts)
            landmark_entries = feature_order[concat_ranges(starts, ends - starts)]
            flat_indices = (
                row[string_entries] * len(landmarks) + column[landmark_entries]
            )
            np.add.at(
                values[chunk].ravel(),
                flat_indices,
                weights[string_entries] * landmark_weights[landmark_entries],
            )
        return values


@dataclass(frozen=True)
class LandmarkSvm:
    """Kernel SVM whose margin is `bias` plus a weighted sum of kernel values against the `landmarks`."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        strings: pa.Array,
        signed_labels: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
        bias: float = 0.0,
    ) -> LandmarkSvm:
        """Minimise the squared hinge loss, with per-example costs, in the span of the landmarks.

        `bias` is fixed rather than learned: it is the margin of a string unlike any training example.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        embeddings = np.empty((len(strings), whitening.shape[1]))
        for chunk in slice_by_bytes(strings, _CHUNK_BYTES):
            embeddings[chunk] = kernel.matrix(strings[chunk], landmarks) @ whitening
        embeddings *= signed_labels[:, None]
        weights = _minimise_squared_hinge(embeddings, 1 - signed_labels * bias, costs)
        return cls(kernel, landmarks, whitening @ weights, bias)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Compute margins. Landmark weights are pre-aggregated by feature, so per-string cost is independent of landmark count."""
        landmark, feature, weights = self.kernel.features(self.landmarks)
        weight_table = np.zeros(1 << FEATURE_BITS, np.float32)
        np.add.at(
            weight_table,
            feature,
            (weights * self.coefficients[landmark]).astype(np.float32),
        )
        margins = np.full(len(strings), self.bias, float)
        for chunk in slice_by_bytes(strings, _CHUNK_BYTES):
            row, feature, weights = self.kernel.features(strings[chunk])
            margins[chunk] += np.bincount(
                row, weights * weight_table[feature], chunk.stop - chunk.start
            )
        return margins

    def as_dict(self) -> dict[str, Any]:
        landmarks = self.landmarks.to_pylist()
        coefficients = self.coefficients.tolist()
        return {
            "kernel": asdict(self.kernel),
            "landmarks": landmarks,
            "coefficients": coefficients,
            "bias": self.bias,
        }

    @classmethod
    def from_dict(cls, state: dict[str, Any]) -> LandmarkSvm:
        landmarks = pa.array(state["landmarks"], pa.string())
        coefficients = np.array(state["coefficients"], float)
        return cls(
            SubsequenceKernel(**state["kernel"]), landmarks, coefficients, state["bias"]
        )


def _minimise_squared_hinge(
    signed_features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the loss with Newton's method, which converges in finitely many steps on this piecewise quadratic."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(targets - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        violates_margin = signed_features @ weights < targets
        scale = np.sqrt(2 * costs[violates_margin])
        scaled = signed_features[violates_margin]
        scaled *= scale[:, None]
        hessian = np.eye(len(weights)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, scaled.T @ (scale * targets[violates_margin]))
            - weights
        )
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - new_loss <= 1e-9 * prev_loss:
            return weights
    raise ArithmeticError("The support vector machine did not converge.")

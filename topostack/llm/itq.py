"""Iterative quantisation (Gong and Lazebnik, 2011) for similarity-preserving binary codes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Codes are split into substrings of this many bits, each used as the key of one hash table.
SUBSTRING_BITS = 32
MAX_TABLES = 256

_N_COMPONENTS = 64
_N_ITERATIONS = 20
_N_PROBES = 4_000
# Centring balances the bits but widens angles between unit vectors. With this cap on the shift,
# the angles at most double.
_MAX_SHIFT = 0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises binary quantisation error, from a random initialisation."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2)).Q
    for _ in range(_N_ITERATIONS):
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def _rotate_towards(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards a direction until its similarity to the original is ``cosine``."""
    orthogonal = normalize_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return normalize_rows(cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal)


@dataclass(frozen=True)
class Quantiser:
    """A binary quantiser with a centring offset and one hyperplane (column of ``planes``) per bit."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_cosine: float, target_recall: float
    ) -> Quantiser:
        """Learn rotations of the principal components until the code reaches the target recall.

        Half of the sample is used for training. Held-out vectors are paired with synthetic
        neighbours at exactly ``min_cosine``, and rotations are added until ``target_recall`` of
        those pairs match on at least one substring. More similar pairs have higher recall.

        The target must be met for two kinds of neighbour: those in a random direction, and those
        along the difference of two sample vectors. In high dimensions the first kind differs mostly
        outside the retained components, so it is much easier to find than pairs that follow the
        data distribution.
        """
        rng = np.random.default_rng(0)
        training = sample[::2]
        held_out = sample[len(sample) > 1 :: 2]
        mean = training.mean(axis=0)
        centre = mean * _MAX_SHIFT / max(np.linalg.norm(mean), _MAX_SHIFT)
        centred = training - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_N_COMPONENTS:
        ]

        probes = held_out[np.arange(_N_PROBES) % len(held_out)]
        noise = rng.normal(size=probes.shape)
        # Use a separate RNG stream so that pair sampling does not affect the rotations.
        (pair_rng,) = rng.spawn(1)
        left_idx = pair_rng.integers(len(sample), size=_N_PROBES)
        right_idx = (
            left_idx + pair_rng.integers(1, max(len(sample), 2), _N_PROBES)
        ) % len(sample)
        direction_sets = (noise, sample[left_idx] - sample[right_idx])
        neighbour_sets = [
            _rotate_towards(probes, directions, min_cosine)
            for directions in direction_sets
        ]

        blocks = []
        is_matched = np.zeros((len(neighbour_sets), _N_PROBES), bool)
        n_rotations = math.ceil(_N_COMPONENTS / components.shape[1])
        max_blocks = MAX_TABLES * SUBSTRING_BITS // _N_COMPONENTS
        while (
            is_matched.mean(axis=1).min() < target_recall and len(blocks) < max_blocks
        ):
            rotations = [
                learn_rotation(centred @ components, rng) for _ in range(n_rotations)
            ]
            block = cls(centre, (components @ np.hstack(rotations))[:, :_N_COMPONENTS])
            neighbour_codes = np.stack(
                [block.substrings(neighbours) for neighbours in neighbour_sets]
            )
            is_matched |= (block.substrings(probes) == neighbour_codes).any(axis=2)
            blocks.append(block.planes)
        return cls(centre, np.hstack(blocks))

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one 32-bit integer per hash table."""
        return np.packbits((unit_vectors - self.centre) @ self.planes > 0, axis=1).view(
            np.int32
        )

"""Binary codes for vectors, learned by iterative quantisation (ITQ).

Centred unit vectors are projected onto their principal components and then rotated to minimise the
quantisation error, which also balances the bits. Several rotations are concatenated into a long
code. For multi-index hashing it is split into disjoint substrings, each the key of one hash table:
codes within a small Hamming distance share at least one substring.
"""

from dataclasses import dataclass, replace

import numpy as np

# Number of leading code bits used to filter a bucket's members by Hamming distance.
SKETCH_BITS = 256

_MAX_BITS = 2048
_COMPONENTS = 64
_ITERATIONS = 25
_CALIBRATION_PAIRS = 4096
_BUCKET_ROWS = 128
_MIN_KEY_BITS = 8
_KEY_BITS_LIMIT = 48


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes and derives hash table keys from them."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int = 0
    tables: int = 1
    radius: int = SKETCH_BITS

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return one key per code and table: the table index packed with its code substring."""
        shape = len(codes), self.tables, self.key_bits
        substrings = codes[:, : self.tables * self.key_bits].reshape(shape)
        table_prefixes = np.arange(self.tables) << _KEY_BITS_LIMIT
        return substrings @ (1 << np.arange(self.key_bits)) | table_prefixes


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision without overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating sign and Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        signs = np.copysign(1.0, points @ rotation)
        u, _, vt = np.linalg.svd(points.T @ signs)
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, rows: int, threshold: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors and size its hash tables for ``rows`` vectors.

    Key length grows with the row count to keep buckets small. Tables are then added until a
    ``recall`` fraction of calibration pairs, generated with cosine similarity ``threshold``,
    collide in at least one table. If the longest code falls short, the keys are shortened until
    the target is met.
    """
    rng = np.random.default_rng(seed)
    # Shrink the mean so that centring a few similar vectors does not point them in opposite ways.
    centre = sample.sum(axis=0) / (len(sample) + _COMPONENTS)
    centred = sample - centre
    basis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_COMPONENTS:]
    points = centred @ basis
    pairs = _calibration_pairs(sample, basis, threshold, rng)

    bits, projections = SKETCH_BITS, []
    key_bits = max((rows // _BUCKET_ROWS).bit_length(), _MIN_KEY_BITS)
    while True:
        while len(projections) * basis.shape[1] < bits:
            projections.append(basis @ learn_rotation(points, rng))
        model = Quantiser(
            centre, np.hstack(projections), key_bits, bits // max(key_bits, 1)
        )
        left, right = map(model.codes, pairs)
        recalls = np.logical_or.accumulate(
            model.keys(left) == model.keys(right), axis=1
        ).mean(axis=0)
        if recalls[-1] >= recall:
            radius = (left != right)[:, :SKETCH_BITS].sum(axis=1).max()
            return replace(
                model, tables=int(np.argmax(recalls >= recall)) + 1, radius=int(radius)
            )
        bits, key_bits = (
            (2 * bits, key_bits) if bits < _MAX_BITS else (bits, key_bits - 1)
        )


def _calibration_pairs(
    sample: np.ndarray, basis: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with copies perturbed only in directions that the codes capture."""
    anchors = sample[np.arange(_CALIBRATION_PAIRS) % len(sample)]
    noise = rng.normal(size=(_CALIBRATION_PAIRS, basis.shape[1])) @ basis.T
    noise = normalise_rows(
        noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * noise

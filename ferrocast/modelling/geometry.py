"""NumPy routines for nearest-neighbour search. These run inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compute distances in batches of this many rows to limit task memory.
_ROW_BATCH_SIZE = 128


def z_order_keys(vectors: np.ndarray, radius: float, seed: int) -> list[bytes]:
    """Compute the Z-order key of each vector within a ball of the given ``radius``.

    Each ``seed`` gives a different rotation and shift, so neighbours separated on one curve can be close on another.
    """
    rng = np.random.default_rng(seed)
    dimensions = vectors.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    unit_coords = (vectors @ rotation / radius + 1) / 4 + rng.uniform(
        0, 0.5, dimensions
    )
    bits = np.unpackbits((unit_coords * 2**32).astype(">u4").view(np.uint8)).reshape(
        len(vectors), dimensions, 32
    )
    return [
        key.tobytes()
        for key in np.packbits(
            bits.transpose(0, 2, 1).reshape(len(vectors), -1), axis=1
        )
    ]


def find_nearest_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Find each row's ``k`` nearest neighbours within the block, excluding itself."""
    block = block.sort_values("id")
    ids = block["id"].to_numpy()
    vectors = np.stack(block["vector"])
    centred = vectors - vectors.mean(axis=0)
    k = min(k, len(ids) - 1)
    squared_norms = (centred * centred).sum(axis=1)
    nearest = []
    for rows in np.array_split(np.arange(len(ids)), 1 + len(ids) // _ROW_BATCH_SIZE):
        distance_scores = squared_norms - 2 * centred[rows] @ centred.T
        distance_scores[np.arange(len(rows)), rows] = np.inf
        nearest.append(np.argpartition(distance_scores, k)[:, :k].copy())
    nearest = np.vstack(nearest)
    distances = np.linalg.norm(vectors[:, None] - vectors[nearest], axis=2)
    return pd.DataFrame(
        {
            "id": ids.repeat(k),
            "peer": ids[nearest].ravel(),
            "distance": distances.ravel(),
        }
    )

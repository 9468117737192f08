"""A blocked Bloom filter built with Spark, with vectorized lookups. All bits of a key fall in one 64-bit cell."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import arrays

BITS_PER_KEY = 8
CELLS_PER_KEY = 4
# Caps the filter at 32 MB. Exceeding its capacity only increases the false positive rate.
MAX_CELLS = 1 << 22


def _cell_indices_and_masks(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each 64-bit hash."""
    hashes = arrays.rehash(keys, 0)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (keys % n_cells).view(np.int64), masks


def build(keys: DataFrame, max_cells: int = MAX_CELLS) -> np.ndarray:
    """Build a Bloom filter from the hashes in the ``key`` column of a materialized DataFrame."""
    n_cells = min(CELLS_PER_KEY * keys.count() + 1, max_cells)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _cell_indices_and_masks(
                batch["key"].to_numpy().view(np.uint64), n_cells
            )
            yield pa.record_batch({"cell": indices, "bits": masks.view(np.int64)})

    merged = (
        keys.mapInArrow(compute_masks, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells.view(np.uint64)


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are rare, and there are no false negatives."""
    indices, masks = _cell_indices_and_masks(keys, len(cells))
    return cells[indices] & masks == masks

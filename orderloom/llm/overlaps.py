"""Exact intersection sizes between two bounded blocks of sets."""

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import concat_ranges

_SHORT_LIST_THRESHOLD = 8
_COLUMNS = 4096


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``.

    Each left element is looked up in an inverted index of the right sets, and adds one for each set
    in its posting list. Short lists are scanned directly. Long lists, typical of near-duplicates,
    are encoded as indicator columns and counted by matrix multiplication.
    """
    elements = right.flatten().to_numpy()
    order = np.argsort(elements)
    elements = elements[order]
    right_rows = right.value_parent_indices().to_numpy()[order]
    left_elements = left.flatten().to_numpy()
    left_rows = left.value_parent_indices().to_numpy()
    starts = np.searchsorted(elements, left_elements)
    lengths = np.searchsorted(elements, left_elements, "right") - starts

    is_long = lengths > _SHORT_LIST_THRESHOLD
    scan_lengths = np.where(is_long, 0, lengths)
    cells = (
        np.repeat(left_rows * len(right), scan_lengths)
        + right_rows[concat_ranges(starts, scan_lengths)]
    )
    counts = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )
    if not is_long.any():
        return counts

    starts, unique_idx, columns = np.unique(
        starts[is_long], return_index=True, return_inverse=True
    )
    left_rows = left_rows[is_long]
    lengths = lengths[is_long][unique_idx]
    for offset in range(0, len(starts), _COLUMNS):
        chunk_starts = starts[offset : offset + _COLUMNS]
        chunk_lengths = lengths[offset : offset + _COLUMNS]
        width = len(chunk_starts)
        left_matrix, right_matrix = (
            np.zeros((len(side), width), np.float32) for side in (left, right)
        )
        in_chunk = columns // _COLUMNS == offset // _COLUMNS
        left_matrix[left_rows[in_chunk], columns[in_chunk] - offset] = 1
        right_matrix[
            right_rows[concat_ranges(chunk_starts, chunk_lengths)],
            np.arange(width).repeat(chunk_lengths),
        ] = 1
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts

"""Sets of columns as rows of bits, for counting what many sets share."""

from __future__ import annotations

import numpy as np


def bit_rows(row: np.ndarray, column: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """(rows, words) of 64 bits each, in which the bit of every given (row, column) is set."""
    bits = np.zeros((rows, -(-columns // 64)), np.uint64)
    np.bitwise_or.at(bits, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    return bits

"""Places in a text's UTF-8 bytes as places in its code points."""

from __future__ import annotations

import numpy as np


def points_before(data: bytes) -> np.ndarray:
    """How many code points begin before each byte, and in all."""
    begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate(([0], np.cumsum(begins)))

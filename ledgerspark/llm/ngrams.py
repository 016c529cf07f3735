"""Hash codes of all character n-grams of a text, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20  # characters handled at once, so memory does not follow the longest text
_BASE = np.uint32(0x01000193)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_codes(text: str, lengths: tuple[int, ...], bits: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(length, start, codes)``: ``codes[i]`` has ``bits`` bits and stands for
    the n-gram of ``length`` characters that starts at ``start + i``.

    ``lengths`` ascend. Texts shorter than a length give nothing for it.
    """
    longest = lengths[-1]
    for start in range(0, max(1, len(text) - lengths[0] + 1), BLOCK):
        points = code_points(text[start:start + BLOCK + longest - 1])
        codes = points
        for n in range(1, longest + 1):
            if n > 1:
                codes = codes[:-1] * _BASE + points[n - 1:]
            if n in lengths:
                yield n, start, _spread(codes[:BLOCK]) >> np.uint32(32 - bits)


def _spread(codes: np.ndarray) -> np.ndarray:
    codes = codes ^ (codes >> np.uint32(15))
    codes *= np.uint32(0x9E3779B1)
    return codes

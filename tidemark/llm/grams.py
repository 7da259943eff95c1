"""Letters, scripts and hashed character n-grams of a text, as numpy arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

_TABLE = 0x20000

# First and last code point of each script's letters.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0xFB50, 0xFEFC)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
SCRIPT_NAMES = ["other", *SCRIPTS]


@cache
def _lower_table(digits: bool) -> np.ndarray:
    """Lower-case form of each letter (and digit, if asked for), 0 for anything else."""
    table = np.zeros(_TABLE + 1, np.uint32)
    for code in range(_TABLE):
        char = chr(code)
        if char.isalnum() if digits else char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@cache
def _script_table() -> np.ndarray:
    table = np.zeros(_TABLE + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = number
    return table


def letters(text: str, digits: bool = False) -> np.ndarray:
    """One value per character: its lower-case letter's code point, 0 if it is no letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = _lower_table(digits)[np.minimum(codes, _TABLE)]
    return np.where(codes >= _TABLE, codes, low) if len(codes) and codes.max() >= _TABLE else low


def scripts(codes: np.ndarray) -> np.ndarray:
    """Index into SCRIPT_NAMES for each code point."""
    return _script_table()[np.minimum(codes, _TABLE)]


def squeezed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` between single 0s, each run of 0 cut to one, and each value's index in ``codes``.

    The leading 0 has index -1.
    """
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = codes
    keep = padded != 0
    keep[1:] |= padded[:-1] != 0
    keep[0] = True
    at = np.flatnonzero(keep)
    return padded[at], at - 1


def gram_buckets(codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """For each size, the hash bucket (below ``2**bits``) of the n-gram at each start."""
    out = []
    rolled = np.zeros(len(codes) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        if len(codes) < size:
            rolled = rolled[:0]
        else:
            rolled = rolled[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in sizes:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x297A2D39)
            out.append(mixed >> np.uint32(32 - bits))
    return out

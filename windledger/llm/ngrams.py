"""Hashed character n-grams of whole texts, as numpy arrays of bucket numbers."""

from __future__ import annotations

import numpy as np


class NgramHasher:
    """Maps every character n-gram of a text to one of ``2 ** bits`` buckets.

    Texts are lower-cased first. A text shorter than the smallest size, an
    empty text and None give no n-grams. The same text gives the same buckets
    in every process.
    """

    def __init__(self, sizes: tuple[int, ...], bits: int):
        self.sizes = sizes
        self.bits = bits
        self._seen: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"sizes": self.sizes, "bits": self.bits, "_seen": None}

    def buckets(self, text: str | None) -> np.ndarray:
        """The bucket of each n-gram, repeats included."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        found = []
        rolling = points
        for size in range(1, max(self.sizes) + 1):
            if size > 1:
                rolling = rolling[:-1] * np.uint32(0x01000193) + points[size - 1 :]
            if not len(rolling):
                break
            if size in self.sizes:
                mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1)
                found.append(mixed >> np.uint32(32 - self.bits))
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def distinct(self, text: str | None) -> np.ndarray:
        """Each bucket that occurs in the text, once."""
        found = self.buckets(text)
        if self._seen is None:
            self._seen = np.zeros(1 << self.bits, np.int32)
        order = np.arange(len(found), dtype=np.int32)
        self._seen[found] = order  # one occurrence of each bucket is left standing
        return found[self._seen[found] == order]

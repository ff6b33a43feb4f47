"""Elias-Fano coding of sorted integers, with lookups in the coded form."""

from __future__ import annotations

import tempfile

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Sorted non-negative integers below 2**63 as bytes.

    Each value is split: its low bytes are stored as they are, its high part in unary as the number of
    zero bits before its one bit. Low parts have whole bytes, so a value takes about two bits and up to
    seven more than it must.
    """
    n, top = len(values), int(values[-1]) + 1 if len(values) else 1
    low_bytes = max(0, -(-(top // max(n, 1)).bit_length() // 8))
    values = values.astype("<u8")
    low = values.view(np.uint8).reshape(n, 8)[:, :low_bytes]
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    bits = np.zeros((int(high[-1]) if n else 0) + n + 1, np.uint8)
    bits[high + np.arange(n)] = 1
    head = np.array([n, low_bytes, len(bits)], "<i8")
    return head.tobytes() + np.packbits(bits).tobytes() + low.tobytes()


class Monotone:
    """A coded sequence, mapped from a file so that only the pages in use take memory."""

    def __init__(self, data: bytes) -> None:
        self.n, self.low_bytes, n_bits = np.frombuffer(data, "<i8", 3).tolist()
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        split = 24 + -(-n_bits // 8)
        self.bits = np.unpackbits(mapped[24:split], count=n_bits)
        self.low = mapped[split:].reshape(self.n, self.low_bytes)
        zeros = np.flatnonzero(self.bits == 0)
        #: Values whose high part is below h come before place first[h].
        self.first = np.concatenate([[0], zeros - np.arange(len(zeros))])

    def low_part(self, places: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(places), 8), np.uint8)
        padded[:, : self.low_bytes] = self.low[places]
        return padded.view("<u8")[:, 0]

    def values(self) -> np.ndarray:
        high = np.flatnonzero(self.bits) - np.arange(self.n)
        return (high.astype(np.uint64) << np.uint64(8 * self.low_bytes)) | self.low_part(np.arange(self.n))

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value not below each wanted one, and whether it is equal to it."""
        wanted = wanted.astype(np.uint64)
        high = np.minimum(wanted >> np.uint64(8 * self.low_bytes), len(self.first) - 1).astype(np.int64)
        beyond = (wanted >> np.uint64(8 * self.low_bytes)) >= len(self.first)
        low = wanted & np.uint64(2 ** (8 * self.low_bytes) - 1)
        start = self.first[high].copy()
        stop = np.append(self.first, self.n)[high + 1]
        start[beyond] = stop[beyond] = self.n
        while len(open_ := np.flatnonzero(start < stop)):  # halve what is left of each bucket
            middle = (start[open_] + stop[open_]) // 2
            below = self.low_part(middle) < low[open_]
            start[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
        equal = np.zeros(len(wanted), bool)
        inside = np.flatnonzero(~beyond & (start < np.append(self.first, self.n)[high + 1]))
        equal[inside] = self.low_part(start[inside]) == low[inside]
        return start, equal

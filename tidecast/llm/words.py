"""Word and shingle hashes of text batches, shared by the document operators.

Words are runs of characters other than ASCII white space. All functions work on whole
texts: long texts are hashed piece by piece, so memory holds eight bytes per word
rather than a Python object per word of the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

CHUNK_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SPACES = b" \t\n\r\x0b\x0c"


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the finalizer of SplitMix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX[0]
    codes = (codes ^ (codes >> np.uint64(27))) * _MIX[1]
    return codes ^ (codes >> np.uint64(31))


def multipliers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _STEP + np.uint64(seed)) | np.uint64(1)


def _pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > CHUNK_BYTES:
        end = start + CHUNK_BYTES
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_codes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of the words of all texts, and where each text's words begin.

    The second array has one entry more than there are texts. A null text has no words.
    ``lower`` lower-cases A-Z only.
    """
    parts, words, held, total, starts = [], [], 0, 0, [0]

    def flush() -> None:
        nonlocal words, held
        if words:
            parts.append(pd.util.hash_array(np.array(words, dtype=object), categorize=False))
        words, held = [], 0

    for text in texts:
        data = (text or "").encode()
        for piece in _pieces(data.lower() if lower else data):
            found = piece.split()
            words.extend(found)
            total, held = total + len(found), held + len(piece)
            if held >= CHUNK_BYTES:
                flush()
        starts.append(total)
    flush()
    codes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return codes.astype(np.uint64, copy=False), np.array(starts, np.int64)


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` consecutive words: the Rabin-Karp polynomial, mixed.

    Runs are taken over the whole array; callers leave out those that cross texts.
    """
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    # Doubling: the polynomial over 2k words comes from two polynomials over k words.
    value, width, done = None, 0, codes
    power, step, rest = _STEP, 1, size
    while rest:
        if rest & 1:
            if value is None:
                value, width = done, step
            else:
                keep = len(codes) - (width + step) + 1
                value = value[:keep] * power + done[width:width + keep]
                width += step
        rest >>= 1
        if rest:
            keep = len(codes) - 2 * step + 1
            done = done[:keep] * power + done[step:step + keep]
            power, step = np.uint64(int(power) ** 2 % 2**64), 2 * step
    return mix(value[:count])


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct codes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    codes, starts = word_codes(texts, lower=True)
    for begin, end in zip(starts[:-1], starts[1:]):
        own = codes[begin:end]
        if len(own) >= size:
            yield np.unique(gram_codes(own, size))
        elif len(own):
            yield gram_codes(own, len(own)) + np.uint64(len(own))
        else:
            yield own


def chunks(frame: pd.DataFrame, text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Consecutive slices of ``frame`` with about ``limit`` characters of text each."""
    sizes = frame[text].str.len().fillna(0).to_numpy(dtype=np.int64).cumsum()
    start = 0
    while start < len(frame):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield frame.iloc[start:end]
        start = end

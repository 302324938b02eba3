"""Words of whole texts as numpy arrays, straight from Arrow string buffers.

All separators used here are ASCII bytes, and no ASCII byte occurs inside a longer UTF-8
character, so words can be cut and hashed byte by byte without decoding the text. Work is done
on pieces of a few megabytes, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_rng = np.random.default_rng(20240229)
_BASE = np.uint64(int(_rng.integers(1 << 62, 1 << 63)) | 1)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes outside all the given inclusive ranges."""
    inside = np.ones(256, dtype=bool)
    for low, high in ranges:
        inside[low : high + 1] = False
    return inside


#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and past-the-last byte of every word, and the index of each text's first word.

    A word is a maximal run of bytes that ``in_word`` marks, within one text.
    """
    inside = in_word[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, A-Z counted as a-z if ``lower``."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    out = np.zeros(len(starts), dtype=np.uint64)
    lengths = ends - starts
    total = np.cumsum(lengths)
    done = 0
    while done < len(starts):
        before = total[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(total, before + PIECE_BYTES, side="right")))
        size = lengths[done:upto]
        first = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(first, size)
        powers = np.full(int(size.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values = codes[data[place + np.repeat(starts[done:upto], size)]] * powers[place]
        out[done:upto] = mixed(np.add.reduceat(values, first) + size.astype(np.uint64))
        done = upto
    return out


def hashed_words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the index of each text's first word."""
    data, bounds = text_buffer(texts)
    starts, ends, firsts = word_spans(data, bounds, in_word)
    return word_hashes(data, starts, ends), firsts

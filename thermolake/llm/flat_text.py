"""Text columns as flat byte arrays, with words found and hashed for a whole block at once.

The text operators see documents in Arrow batches. These helpers cut a batch into
blocks of bounded size and work on the UTF-8 bytes of a block with NumPy, so no
Python code runs per word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 15

# Odd multiplier of the rolling hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes that end a word when words are separated by white space alone.
WHITE_SPACE = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows with about `max_bytes` of text; one longer text is its own block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = flatten(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
            last = min(last, batch.num_rows, first + BLOCK_ROWS)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def separators(excluded: Iterable[int]) -> np.ndarray:
    """Which of the 256 bytes belong to words, given those that do not."""
    inside = np.ones(256, bool)
    inside[list(excluded)] = False
    return inside


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes, and the index of each text's first word."""
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = member.copy()
    starts[1:] &= ~member[:-1] | edge[1:-1]
    ends = member.copy()
    ends[:-1] &= ~member[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept between blocks of usual size."""
    if n > _powers.get("n", -1):
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for factor in (_BASE, _INVERSE):
            x = np.full(size, factor, np.uint64)
            x[0] = 1
            made.append(np.multiply.accumulate(x))
        if size > 4 * BLOCK_BYTES:
            return made[0][:n], made[1][:n]
        _powers.update(n=size, up=made[0], down=made[1])
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def ordinals(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive groups of the given sizes."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of the given columns, cast to the schema."""
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

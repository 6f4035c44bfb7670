"""Vectorized text processing on executors, over size-bounded slices of Arrow batches."""

import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from curbside.session import ship_library

SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_FINE_BITS = 10


def as_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Unlike strings, bytes reach Python even if malformed."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def batch_slices(text_lengths: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `SLICE_BYTES`, keeping texts whole. An oversized text ends its slice."""
    lengths = text_lengths.to_numpy().astype(np.int64) + 1
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // SLICE_BYTES, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across tasks, so this memory would otherwise count against the executor in later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable, return_type: pa.DataType, text: Column, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a list of texts as bytes, plus one list per extra column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        lengths = pc.binary_length(columns[0])
        results = (
            func(*(column[row_slice].to_pylist() for column in columns))
            for row_slice in batch_slices(lengths)
        )
        values = pa.chunked_array(
            [pa.array(result, return_type) for result in results], return_type
        ).combine_chunks()
        release_memory()
        return values

    ship_library(SparkSession.active().sparkContext)
    return arrow_udf(apply_in_slices, from_arrow_type(return_type))(
        as_bytes(text), *extra_columns
    )


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline before and after each text, and each text's start offset."""
    decoded = [text.decode(errors="replace") for text in texts]
    lengths = np.array([len(text) + 1 for text in decoded])
    codes = np.frombuffer("\n".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    return codes, np.cumsum(lengths) - lengths + 1


@cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_characters), bool)
    for match in regex.finditer(f"{character_class}+", all_characters):
        table[match.start() : match.end()] = True
    return table


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. `mask` must be false at both ends."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def positions_to_text_indices(
    positions: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the index of the text containing each position. `positions` must be in ascending order."""
    first_indices = np.searchsorted(positions, text_starts)
    return np.repeat(
        np.arange(len(text_starts)), np.diff(first_indices, append=len(positions))
    )


def span_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps start and end offsets to 64-bit polynomial hashes, in constant time per span."""
    prefix_sums = np.outer(*_power_tables(_HASH_BASE, len(codes))).ravel()[
        : len(codes) + 1
    ]
    prefix_sums[1:] *= codes
    np.cumsum(prefix_sums, out=prefix_sums)
    # The inverse powers leave one factor of the base, so even a single-character hash uses all 64 bits.
    coarse, fine = _power_tables(pow(_HASH_BASE, -1, 2**64), len(codes))

    def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse_powers = coarse[starts >> _FINE_BITS] * fine[starts & (len(fine) - 1)]
        return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers).view(
            np.int64
        )

    return hash_spans


def _power_tables(base: int, max_index: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small tables whose flattened outer product is base ** (n + 1) for n from 0 to at least `max_index`."""
    fine = np.cumprod(np.full(1 << _FINE_BITS, base, np.uint64))
    return fine[-1] ** np.arange((max_index >> _FINE_BITS) + 1, dtype=np.uint64), fine

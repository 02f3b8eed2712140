"""Which 64-bit keys occur often: a filter of fixed size, built from all rows.

Tasks count keys in chunks and send them as packed, sorted runs. Each run belongs
to one slice of the key space; slices hold a bounded number of keys, as keys are
hashes. The filter has one bit per range of keys. A key that occurs often is never
missed; a rare one may share a set bit, so callers check what the filter lets pass.
The more keys it holds, the more rare ones pass: that costs time, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first bits of a key choose its bit in the filter: 2**27 bits are 16 MB.
FILTER_BITS = 27
# Keys that one slice should hold, and the most bits that number the slices.
SLICE_KEYS, MOST_SLICE_BITS = 1 << 21, 20
# Bits of a key that a packed run keeps, and bytes of a packed key with its count.
_KEPT, _WIDTH = 32, 5

PACKED = "slice int, shard int, keys binary"


def slice_bits(n_keys: int) -> int:
    """Bits that number the slices of about ``n_keys`` keys."""
    return min(max(3, (n_keys // SLICE_KEYS).bit_length()), MOST_SLICE_BITS)


def pack_keys(keys: np.ndarray, counts: np.ndarray | int, bits: int, shard: int = 0) -> pd.DataFrame:
    """Rows of ``PACKED`` for distinct sorted ``keys``; counts above 255 stay 255."""
    numbers = (keys >> np.uint64(64 - bits)).astype(np.int64)
    rest = (keys << np.uint64(bits)) >> np.uint64(64 - _KEPT) << np.uint64(8)
    packed = (rest | np.minimum(counts, 255).astype(np.uint64)).view(np.uint8).reshape(-1, 8)[:, :_WIDTH]
    starts = np.flatnonzero(np.diff(numbers, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    return pd.DataFrame({"slice": numbers[starts].astype(np.int32), "shard": np.int32(shard),
                         "keys": [packed[a:b].tobytes() for a, b in zip(starts, ends)]})


def _often(runs: list[bytes], least: int) -> np.ndarray:
    """The kept bits of keys whose counts add up to ``least`` over all runs."""
    records = np.zeros((sum(map(len, runs)) // _WIDTH, 8), np.uint8)
    records[:, :_WIDTH] = np.frombuffer(b"".join(runs), np.uint8).reshape(-1, _WIDTH)
    values = np.sort(records.view(np.uint64).ravel())
    keys = values >> np.uint64(8)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    totals = np.add.reduceat((values & np.uint64(255)).astype(np.int64), starts)
    return keys[starts[totals >= least]]


class KeyFilter:
    """Tells which keys may be frequent; send it to tasks as it is."""

    def __init__(self, bits):
        self._bits = bits

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self._bits.value, np.uint8)
        at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_keys(packed: DataFrame, bits: int, least: int) -> KeyFilter:
    """Filter of the keys that reach ``least`` within any one shard."""
    width = FILTER_BITS - bits

    def slice_of_filter(rows: pd.DataFrame) -> pd.DataFrame:
        on = np.zeros(1 << width, bool)
        for _, runs in rows.groupby("shard")["keys"]:
            on[(_often(list(runs), least) >> np.uint64(_KEPT - width)).astype(np.int64)] = True
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [np.packbits(on).tobytes()]})

    spark = packed.sparkSession
    size = (1 << width) // 8
    whole = bytearray(size << bits)
    # All slices together are the filter: 16 MB whatever the input.
    for row in packed.groupBy("slice").applyInPandas(slice_of_filter, "slice int, bits binary").collect():
        whole[row["slice"] * size:(row["slice"] + 1) * size] = row["bits"]
    return KeyFilter(spark.sparkContext.broadcast(bytes(whole)))


def key_filter(keys: DataFrame) -> KeyFilter:
    """Filter of the column ``key``, a 64-bit hash."""
    bits = slice_bits(keys.count())

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield pack_keys(np.unique(f["key"].to_numpy(np.int64).view(np.uint64)), 1, bits)

    return frequent_keys(keys.select("key").mapInPandas(pack, PACKED), bits, 1)


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

"""Many small entries packed into few rows, so that a shuffle doesn't pay for each of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.shingles import mix


def shelve(keys: np.ndarray, columns: dict[str, np.ndarray], shelves: int) -> pa.Table:
    """One row for each shelf, a hash group of keys, with the 64-bit keys and values of its entries."""
    shelf = (mix(keys.view(np.uint64)) % np.uint64(shelves)).astype(np.int32)
    order = np.lexsort((keys, shelf))
    cuts = np.flatnonzero(np.diff(shelf[order], prepend=-1))
    parts = np.split(order, cuts[1:]) if len(order) else []
    packed = {"key": keys, **columns}
    return pa.table({"shelf": pa.array(shelf[order][cuts], pa.int32())} | {c: pa.array([v[p].tobytes() for p in parts], pa.binary()) for c, v in packed.items()})


def shelf_schema(*columns: str) -> str:
    return ", ".join(["shelf int", "key binary", *(f"{c} binary" for c in columns)])


def unshelve(rows: pa.Table, by: str, *others: str) -> tuple[np.ndarray, np.ndarray, dict[str, pa.ListArray]]:
    """The distinct keys of a shelf, where their entries begin and end, and each key's values ordered by ``by``."""
    read = lambda column: np.frombuffer(b"".join(rows[column].to_pylist()), np.int64)
    keys, first = read("key"), read(by)
    order = np.lexsort((first, keys))
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return keys[starts], offsets, {c: pa.ListArray.from_arrays(offsets, pa.array(read(c)[order])) for c in (by, *others)}

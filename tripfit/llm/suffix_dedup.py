"""Removing passages that documents share, found in a column-wise multi-string construction.

A passage repeats if a string of `length` bytes in it also starts in an earlier document. Only
strings around a shared anchor can be equal: the anchor of a string is its shorter piece with the
least hash, so equal strings have equal anchors at equal places.

1. Every block of documents lists its anchors; those found in two documents or more are kept.
2. The bytes around each kept anchor become a row, with all anchors in one column. Of equal rows in a
   block, only those of the smallest document go on to the task that owns the anchor.
3. There, one symbol of every row is inserted each round, from the last column to the first. Rows are
   kept in the order of what has been inserted (the positional form of the collection's
   Burrows-Wheeler transform), with the length of the prefix that each shares with the one before.
   Neighbours that share `length` bytes hold the same string.

The columns pass through Spark's shuffle files in order; no task writes files of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.llm.text_arrays import distinct, eight_bytes, mixed
from tripfit.sources.tables import load

LENGTH = 50
_ANCHOR = 24
_BLOCK_BYTES = 16 << 20
_LAST = np.iinfo(np.int64).max
_EACH_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: A document, a place in it with so many more after it, and the strings there that are repeated.
_FOUND = np.dtype([("row", "<u8"), ("at", "<i4"), ("more", "<u4"), ("starts", "<u8")])


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the string at each place, its anchor's hash and the anchor's place."""
    count = len(data) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    view = eight_bytes(data)
    factor = np.uint64(0x9E3779B97F4A7C15)
    pieces = len(data) - _ANCHOR + 1
    hashes = mixed(((view[:pieces] * factor ^ view[8 : pieces + 8]) * factor ^ view[16 : pieces + 16]) * factor)
    least, places, covered = hashes, np.arange(pieces, dtype=np.int32), 1
    while covered < length - _ANCHOR + 1:
        # Two windows side by side, or overlapping at last, give one of up to twice the width.
        step = min(covered, length - _ANCHOR + 1 - covered)
        later = least[step:] < least[:-step]
        places = np.where(later, places[step:], places[:-step])
        least = np.minimum(least[step:], least[:-step])
        covered += step
    return least, places.astype(np.int64)


def _documents(table: pa.Table):
    """(row id, doc_id, bytes) of each document; rows alike in both share an id."""
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        yield xxhash.xxh3_64_intdigest(data, seed=xxhash.xxh3_64_intdigest(repr(doc_id))), doc_id, data


def _packed(owner: np.ndarray, rows: np.ndarray, block: int) -> pa.Table:
    order = np.argsort(owner, kind="stable")
    owner, rows = owner[order], rows[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    data = [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])]
    return pa.table({"owner": owner[starts], "block": pa.array([block] * len(data), pa.int64()), "data": pa.array(data, pa.binary())})


_PACKED = "owner long, block long, data binary"


def _found(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    found = np.empty(len(rows), dtype=_FOUND)
    found["row"], found["at"], found["more"], found["starts"] = rows["row"], rows["at"], rows["more"], starts
    return found


def _covered(found: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which bytes of a text of that size the found strings cover."""
    places, bits = np.nonzero(found["starts"][:, None] & _EACH_BIT)
    begins = found["at"][places] + bits
    more = found["more"][places].astype(np.int64)
    if more.any():
        begins = np.repeat(begins, more + 1) + np.arange(len(more) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    starts = np.zeros(size + 1, dtype=np.int32)
    starts[begins + 1] = 1
    before = np.cumsum(starts, out=starts)  # strings that start before each byte
    gone = before[1:].copy()
    gone[length:] -= before[1 : size - length + 1]
    return gone > 0


def distinct_rows(rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that other blocks must see, with their anchors, and those that an earlier document of this block has.

    A passage that many documents share gives many equal rows, of which only those of the smallest
    document are compared further. Equal rows at places in a row, as in a ruler, become one.
    """
    if not len(rows):
        return rows, anchors, rows
    joins = (rows["row"][1:] == rows["row"][:-1]) & (rows["at"][1:] == rows["at"][:-1] + 1)
    joins &= (rows["first"][1:] == rows["first"][:-1]) & (rows["last"][1:] == rows["last"][:-1])
    near = np.flatnonzero(joins)
    joins[near] = (rows["text"][near + 1] == rows["text"][near]).all(axis=1)
    starts = np.flatnonzero(np.concatenate(([True], ~joins)))
    more = np.diff(starts, append=len(rows)) - 1
    rows, anchors = rows[starts], anchors[starts]
    rows["more"] = more

    padded = np.zeros((len(rows), -(-(rows["text"].shape[1] + 2) // 8) * 8), dtype=np.uint8)
    padded[:, : rows["text"].shape[1]] = rows["text"]
    padded[:, -2], padded[:, -1] = rows["first"], rows["last"]
    keys = np.zeros(len(rows), dtype=np.uint64)
    for part in padded.view("<u8").T:
        keys = mixed((keys ^ part) * np.uint64(0x9E3779B97F4A7C15))
    order = np.lexsort((rows["doc"], keys))
    rows, padded, anchors = rows[order], padded[order], anchors[order]
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    head = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    repeats = (rows["doc"] > rows["doc"][head]) & (padded == padded[head]).all(axis=1)
    return rows[~repeats], anchors[~repeats], rows[repeats]


def repeated_strings(columns: np.ndarray, first: np.ndarray, last: np.ndarray, order_of: np.ndarray, length: int) -> np.ndarray:
    """For each row, a bit for each column at which a string starts that a smaller document has.

    columns[k] holds symbol k of every row; strings of `length` start at the columns first to last,
    and order_of gives each row's document.
    """
    size = columns.shape[1]
    rows, shared = np.arange(size), np.zeros(size, dtype=np.int64)
    found = np.zeros(size, dtype=np.uint64)
    for k in range(len(columns) - 1, -1, -1):
        symbols = columns[k][rows]
        new = np.argsort(symbols, kind="stable")
        begins = np.empty(2 * (size - 1), dtype=np.int64)
        begins[::2], begins[1::2] = new[:-1] + 1, new[1:] + 1
        same = symbols[new[1:]] == symbols[new[:-1]]
        least = np.zeros(size - 1, dtype=np.int64)
        if same.any():
            chosen = begins.reshape(-1, 2)[same].ravel()
            least[same] = np.minimum.reduceat(np.append(shared, 0), chosen)[::2] + 1
        rows, shared = rows[new], np.concatenate(([0], least))
        if k <= len(columns) - length:
            groups = np.flatnonzero(shared < length)
            document = np.where((first[rows] <= k) & (k <= last[rows]), order_of[rows], _LAST)
            smallest = np.repeat(np.minimum.reduceat(document, groups), np.diff(groups, append=size))
            valid = (first[rows] <= k) & (k <= last[rows])
            found[rows[valid & (order_of[rows] > smallest)]] |= np.uint64(1 << k)
    return found


def without_shared_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left) of every row.

    Each byte goes that is covered by a string of `length` bytes which also starts in a document with
    a smaller doc_id, judged on the whole input; n_spans counts the runs removed. Null text is empty.
    A null doc_id comes after all others; rows with the same doc_id take nothing from each other.
    """
    reach = length - _ANCHOR
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // _BLOCK_BYTES + 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    string = np.dtype([("row", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("more", "<u4"), ("first", "u1"), ("last", "u1"), ("text", "u1", (length + reach,))])

    def anchors(table: pa.Table) -> pa.Table:
        by_id: dict[object, list[np.ndarray]] = {}
        for _, doc_id, data in _documents(table):
            by_id.setdefault(doc_id, []).append(_anchors(np.frombuffer(data, dtype=np.uint8), length)[0])
        keys = np.sort(np.concatenate([distinct(np.concatenate(x)) for x in by_id.values()]))
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
        rows = np.empty(len(starts), dtype=[("key", "<u8"), ("many", "u1")])
        rows["key"], rows["many"] = keys[starts], np.diff(starts, append=len(keys)) > 1
        return _packed((rows["key"] % np.uint64(blocks)).astype(np.int64), rows, table["block"][0].as_py())

    def shared(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), dtype=[("key", "<u8"), ("many", "u1")]) for x in table["data"]]
        rows, block = np.concatenate(parts), np.repeat(table["block"].to_numpy(), [len(x) for x in parts])
        keys, place, number = np.unique(rows["key"], return_inverse=True, return_counts=True)
        keep = (number > 1) | (np.bincount(place, rows["many"], len(keys)) > 0)
        out = [(b, rows["key"][(block == b) & keep[place]].tobytes()) for b in np.unique(block)]
        return pa.table({"block": [int(x[0]) for x in out], "keys": pa.array([x[1] for x in out], pa.binary())})

    def strings(table: pa.Table, kept: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.empty(0, dtype=np.uint64), *(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in kept["keys"])]))
        held, owners = [np.empty(0, dtype=string)], [np.empty(0, dtype=np.uint64)]
        for row, doc_id, data in _documents(table) if len(keys) else ():
            data = np.frombuffer(data, dtype=np.uint8)
            hashes, places = _anchors(data, length)
            known = keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes
            own = np.flatnonzero(known)
            if not len(own):
                continue
            begins = np.flatnonzero(np.diff(places[own], prepend=-1))
            start, stop = own[begins], own[np.append(begins[1:], len(own)) - 1]
            anchor = places[start]
            rows = np.zeros(len(start), dtype=string)
            rows["row"], rows["doc"], rows["at"] = row, _LAST - 1 if doc_id is None else doc_id, anchor - reach
            rows["first"], rows["last"] = start - rows["at"], stop - rows["at"]
            padded = np.concatenate((np.zeros(reach, dtype=np.uint8), data, np.zeros(length, dtype=np.uint8)))
            rows["text"] = padded[anchor[:, None] + np.arange(length + reach)]
            held.append(rows)
            owners.append(hashes[start])
        own = table["block"][0].as_py() if table.num_rows else 0
        rows, found_at, repeats = distinct_rows(np.concatenate(held), np.concatenate(owners))
        width = repeats["last"].astype(np.uint64) - repeats["first"] + np.uint64(1)
        every = ((np.uint64(1) << width) - np.uint64(1)) << repeats["first"].astype(np.uint64)
        done = _packed(np.full(len(repeats), own), _found(repeats, every), own)
        dealt = _packed((found_at % np.uint64(blocks)).astype(np.int64), rows, own)
        return pa.concat_tables([x.append_column("done", pa.array([y] * len(x), pa.bool_())) for x, y in ((dealt, False), (done, True))])

    def inserted(table: pa.Table) -> pa.Table:
        done, table = table.filter(table["done"]).drop("done"), table.filter(pc.invert(table["done"]))
        if not len(table):
            return done
        parts = [np.frombuffer(x.as_buffer(), dtype=string) for x in table["data"]]
        rows, block = np.concatenate(parts), np.repeat(table["block"].to_numpy(), [len(x) for x in parts])
        starts = repeated_strings(np.ascontiguousarray(rows["text"].T), rows["first"], rows["last"], rows["doc"], length)
        hit = starts > 0
        return pa.concat_tables([done, _packed(block[hit], _found(rows[hit], starts[hit]), 0)])

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        found = np.concatenate([np.empty(0, dtype=_FOUND), *(np.frombuffer(x.as_buffer(), dtype=_FOUND) for x in spans["data"])])
        found = found[np.argsort(found["row"], kind="stable")]
        out = []
        for row, doc_id, data in _documents(table):
            own = found[np.searchsorted(found["row"], np.uint64(row)) : np.searchsorted(found["row"], np.uint64(row), "right")]
            if len(own):
                gone = _covered(own, len(data), length)
                left = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                out.append((doc_id, len(data), len(data) - len(left), int(runs), left))
            else:
                out.append((doc_id, len(data), 0, 0, data))
        kinds = [table.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*out) if out else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    listed = texts.groupBy("block").applyInArrow(anchors, _PACKED)
    kept = settled(spark, listed.groupBy("owner").applyInArrow(shared, "block long, keys binary"))
    around = texts.groupBy("block").cogroup(kept.groupBy("block")).applyInArrow(strings, f"{_PACKED}, done boolean")
    spans = settled(spark, around.groupBy("owner").applyInArrow(inserted, _PACKED))
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = texts.groupBy("block").cogroup(spans.groupBy("owner")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return result.withColumn("kept_sha256", F.sha2("kept", 256))


def unshared_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier ones have."""
    return without_shared_passages(spark, load(spark, base_dir, "documents")).drop("kept")

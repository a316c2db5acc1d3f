"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors are put in the order of a Hilbert curve and packed into Parquet blocks, so that a block
holds near vectors. Its zone map has the least and greatest value of every dimension. From these,
interval arithmetic bounds the score of an anchor with any row of the block, and only blocks whose
bounds meet a window of scores are read and compared. Anchors are taken in batches of bounded
size, in the same order; their neighbours give them a first bound on what has to be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starhouse.operators.keys import assign_surrogate_keys
from starhouse.runtime import cut_lineage, new_run_folder

#: Rows of a block, the unit that bounds decide on, and of a shelf, the unit that is read from storage.
BLOCK_ROWS = 1024
SHELF_ROWS = 64 * BLOCK_ROWS

#: Bytes of the anchors that are sent to all tasks at a time.
BATCH_BYTES = 16 << 20

#: Bits of each dimension that the order along the curve takes into account.
CURVE_BITS = 2

#: Scaled components beyond this count as this much, so that scores are sums of whole numbers without rounding.
LARGEST = 1 << 22

_CELLS = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("cells", pa.binary()), ("place", pa.binary())])
_BLOCKS = pa.schema([("shelf", pa.int64()), ("first_label", pa.int64()), ("last_label", pa.int64()), ("low", pa.binary()), ("high", pa.binary()),
                     ("ids", pa.binary()), ("labels", pa.binary()), ("cells", pa.binary())])
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers below ``2 ** bits``) on a Hilbert curve through all
    dimensions, as bytes in order. The coordinates are turned into those of the curve bit by bit."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for axis in x:
            above = axis >> bit & 1 == 1
            swapped = np.where(above, 0, (x[0] ^ axis) & rest)
            x[0] ^= np.where(above, rest, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    digits = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(bits * len(x), -1)
    return [row.tobytes() for row in np.packbits(digits.T.astype(np.uint8), axis=1)]


def _place(dims: int, scale: float, low: float, high: float):
    """Scales components to whole numbers and finds each vector's place on the curve."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            cells = np.zeros((len(sizes), dims))
            cells[np.arange(dims) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            cells = np.clip(cells, -LARGEST, LARGEST)
            steps = np.clip((cells / scale - low) / ((high - low) or 1) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            packed = [row.tobytes() for row in cells.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary()), pa.array(hilbert_keys(steps, CURVE_BITS), pa.binary())], schema=_CELLS)
    return place


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that come in order, with their zone maps. Of equal rows one is kept."""
    shelf, kept, last = TaskContext.get().partitionId(), [], None

    def block() -> pa.RecordBatch:
        rows = sorted(kept[:BLOCK_ROWS])
        del kept[:BLOCK_ROWS]
        ids, labels = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
        cells = np.frombuffer(b"".join(r[2] for r in rows), dtype=np.int32).reshape(len(rows), -1)
        values = (shelf, labels.min(), labels.max(), cells.min(0).tobytes(), cells.max(0).tobytes(), ids.tobytes(), labels.tobytes(), cells.tobytes())
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCKS)], schema=_BLOCKS)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "cells"))):
            if row != last:
                kept.append(row)
            last = row
        while len(kept) > BLOCK_ROWS:
            yield block()
    if kept:
        yield block()


def _best(request: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each request, the smaller id first among equals."""
    order = np.lexsort((id, -score, request))
    request = request[order]
    first = np.arange(len(request)) - np.searchsorted(request, request) < k
    return request[first], score[order][first], id[order][first]


class Requests:
    """Windows of scores in which some anchors look for their ``k`` best rows of the same or of another label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int, names: list[np.ndarray]):
        self.ids, self.labels, self.cells = ids, labels, cells.astype(np.float64)
        self.anchor, self.low, self.high, self.same, self.k, self.names = anchor, low.astype(np.float64), high.astype(np.float64), same, k, names

    def needed(self, zone: dict, low: np.ndarray) -> np.ndarray:
        """The requests that a block can hold rows of ``low`` or more for, by its zone map."""
        least, most = (np.frombuffer(zone[c], dtype=np.int32).astype(np.float64) for c in ("low", "high"))
        up, down = np.maximum(self.cells, 0), np.minimum(self.cells, 0)
        bottom, top = up @ least + down @ most, up @ most + down @ least
        if self.same:
            labels = (zone["first_label"] <= self.labels) & (self.labels <= zone["last_label"])
        else:
            labels = (zone["first_label"] != self.labels) | (self.labels != zone["last_label"])
        return np.flatnonzero(labels[self.anchor] & (top[self.anchor] >= low) & (bottom[self.anchor] <= self.high))

    def compare(self, requests: np.ndarray, block: dict) -> tuple[np.ndarray, ...]:
        """The best rows of a block for some requests."""
        ids, labels = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels"))
        cells = np.frombuffer(block["cells"], dtype=np.int32).reshape(len(ids), -1).astype(np.float64)
        anchor = self.anchor[requests]
        scores = self.cells[anchor] @ cells.T
        fits = (labels == self.labels[anchor, None]) == self.same
        fits &= (scores >= self.low[requests, None]) & (scores <= self.high[requests, None]) & (ids != self.ids[anchor, None])
        scores[~fits] = -np.inf
        if len(ids) > self.k:
            fits &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        request, row = np.nonzero(fits)
        return _best(requests[request], scores[request, row], ids[row], self.k)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of all blocks of a task. Whatever is found raises the bound for the blocks behind."""
        low, found = self.low.copy(), (np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64))
        for batch in batches:
            for block in batch.to_pylist():
                needed = self.needed(block, low)
                for start in range(0, len(needed), 2048):
                    new = self.compare(needed[start:start + 2048], block)
                    found = _best(*(np.concatenate(x) for x in zip(found, new)), self.k)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == self.k)
                low[full] = np.maximum(low[full], found[1][np.searchsorted(found[0], full, side="right") - 1])
        request, score, id = found
        yield pa.RecordBatch.from_arrays([*(pa.array(name[request]) for name in self.names), pa.array(id), pa.array(score.astype(np.int64))], schema=_FOUND)


def _find(blocks: DataFrame, requests: Requests) -> DataFrame:
    """The best rows for each request: zone maps choose the shelves that are read, and the blocks that are compared."""
    shared = blocks.sparkSession.sparkContext.broadcast(requests)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shelves = {zone["shelf"] for zone in batch.to_pylist() if len(shared.value.needed(zone, shared.value.low))}
            yield pa.RecordBatch.from_arrays([pa.array(list(shelves), pa.int64())], ["shelf"])

    zones = blocks.select("shelf", "first_label", "last_label", "low", "high")
    shelves = [r.shelf for r in zones.mapInArrow(choose, "shelf long").distinct().collect()]
    found = blocks.where(F.col("shelf").isin(shelves)).mapInArrow(lambda batches: shared.value.search(batches), from_arrow_schema(_FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= requests.k)


def _neighbour_bounds(ids: np.ndarray, labels: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
    """A score that the ``k``-th positive of each anchor reaches at least, from the anchors near it on the curve."""
    bounds = np.full(len(ids), -np.inf)
    for start in range(0, len(ids), BLOCK_ROWS):
        near = slice(start, start + BLOCK_ROWS)
        scores = cells[near].astype(np.float64) @ cells[near].T.astype(np.float64)
        scores[(labels[near, None] != labels[near]) | (ids[near, None] == ids[near])] = -np.inf
        if scores.shape[1] >= k:
            bounds[near] = np.partition(scores, -k, axis=1)[:, -k]
    return bounds


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``id``, ``label``, ``vector``) that meet the condition ``anchors``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of these. The
    higher score comes first, and the smaller id among equals. An anchor's positives are its first other
    rows of the same label. For each of them, the first rows of other labels that score at most as high,
    and at least ``least_percent`` of it, are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive without such rows has none.

    Rows with a NULL id, label or vector, or with a NULL or infinite component or one that is no number,
    take no part. A shorter vector counts as if zeros followed. Equal rows count once.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector")
    size, low, high, count, asked = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count(F.lit(1)), F.count_if(F.expr(anchors))).first()
    folder, dims = new_run_folder(spark, "hard-negatives"), max(size or 1, 1)
    place = _place(dims, scale, low or 0.0, high or 0.0)
    shelves = count // SHELF_ROWS + spark.sparkContext.defaultParallelism
    placed = rows.mapInArrow(place, from_arrow_schema(_CELLS)).repartitionByRange(shelves, "place", "id").sortWithinPartitions("place", "id", "label", "cells")
    placed.mapInArrow(_pack, from_arrow_schema(_BLOCKS)).write.partitionBy("shelf").parquet(f"{folder}/blocks")
    step = max(BATCH_BYTES // (dims * 8), 1)
    waiting = cut_lineage(assign_surrogate_keys(rows.where(anchors).distinct().mapInArrow(place, from_arrow_schema(_CELLS)), ["place", "id"], "number"))
    for batch in range(-(-waiting.count() // step)):
        table = waiting.where(F.col("number").between(batch * step + 1, (batch + 1) * step)).orderBy("number").toArrow()
        blocks = spark.read.schema(from_arrow_schema(_BLOCKS)).parquet(f"{folder}/blocks")
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), dtype=np.int32).reshape(len(ids), dims)
        every, nothing = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        best = _find(blocks, Requests(ids, labels, cells, every, _neighbour_bounds(ids, labels, cells, positives), np.full(len(ids), np.inf), True, positives, [ids, nothing, nothing])).toArrow()
        by_id = np.argsort(ids, kind="stable")
        anchor = by_id[np.searchsorted(ids[by_id], best.column("anchor_id").to_numpy())]
        positive, score = (best.column(c).to_numpy() for c in ("id", "score"))
        windows = Requests(ids, labels, cells, anchor, -(-least_percent * score // 100), score, False, negatives, [ids[anchor], positive, score])
        _find(blocks, windows).write.parquet(f"{folder}/found/{batch}")
    found = spark.read.schema("anchor_id long, positive_id long, rank int, id long, positive_score long, score long").parquet(f"{folder}/found/*") if asked else spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, id long, positive_score long, score long")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

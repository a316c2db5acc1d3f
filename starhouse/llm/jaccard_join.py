"""Groups of similar documents by an exact Jaccard join on word shingles.

The global order of all shingles is cut into fragments. A task holds one fragment of every
document's set, counts there which shingles are shared by different sets and how often, and the
counts are summed per document. Two sets that overlap by three quarters each share at least
three quarters of their own shingles with some other set, so most documents drop out here. Of
the others, each pair that can be similar shares one of its rarest shingles; the overlaps of
those are then counted exactly. Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starhouse.llm.text_bytes import LOWER, RangeHashes, find_words, mix, text_slices
from starhouse.operators.components import connected_components
from starhouse.runtime import cut_lineage

WIDTH = 5
PERCENT = 75

#: Shingles that a task holds at a time: of one fragment, or of documents that are compared.
TASK_SHINGLES = 3_000_000

#: Up to this many documents, their ids are broadcast to pick them (some 50 bytes each).
BROADCAST_DOCUMENTS = 400_000

_LOW, _TEXT = np.uint64(0xFFFFFFFF), np.uint64(0xFFFF)
_PACKED = "part int, keys binary, sizes binary, owners binary, tokens binary, counts binary"


def shingle_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct pairs of a 48-bit shingle hash and the number of its text (low 16 bits), sorted."""
    starts, ends, first = find_words(data, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    words, counts = RangeHashes(LOWER[data]).of(starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(WIDTH, dtype=np.uint64)])
    sums = np.zeros(len(words), dtype=np.uint64)
    for k in range(WIDTH):
        sums = sums * np.uint64(0x2545F4914F6CDD1D) + np.where(left > k, padded[k:k + len(words)], np.uint64(0))
    whole = (counts < WIDTH) & (counts > 0)
    kept = left >= WIDTH
    kept[first[:-1][whole]] = True
    return np.unique(mix(sums[kept]) & ~_TEXT | text[kept])


def _sets(pairs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash of its members, which equal sets share."""
    by_text = np.sort((pairs & _TEXT) << np.uint64(48) | pairs >> np.uint64(16))
    sizes = np.bincount((by_text >> np.uint64(48)).astype(np.int64), minlength=count)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(by_text << np.uint64(16)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


@F.arrow_udf(StructType().add("size", LongType()).add("key", LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """Size and key of each text's shingle set."""
    parts = [_sets(shingle_pairs(data, offsets), len(offsets) - 1) for _, data, offsets in text_slices(texts)]
    sizes, keys = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, dtype=np.int64),) * 2
    return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(keys)], ["size", "key"])


def _pack(part: np.ndarray, owner: np.ndarray, tokens: np.ndarray, counts: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each part (sorted) with the owners that occur in it and their tokens."""
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else np.zeros(1, dtype=np.int64)
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        there, inverse = np.unique(owner[a:b], return_inverse=True)
        small = np.uint16 if len(there) <= 1 << 16 else np.uint32
        rows.append((int(part[a]), keys[there].tobytes(), sizes[there].astype(np.uint32).tobytes(), inverse.astype(small).tobytes(), tokens[a:b].tobytes(), counts[a:b].tobytes()))
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], ["part", "keys", "sizes", "owners", "tokens", "counts"])


def _unpack(rows: pa.Table, token, count) -> tuple[np.ndarray, ...]:
    """Keys and sizes of all sets in the rows, and for each token its set's place among them, the token and its count."""
    keys, sizes, owners, tokens, counts, at = [], [], [], [], [], 0
    for row in zip(*(rows.column(c).to_pylist() for c in ("keys", "sizes", "owners", "tokens", "counts"))):
        keys.append(np.frombuffer(row[0], dtype=np.int64))
        sizes.append(np.frombuffer(row[1], dtype=np.uint32))
        tokens.append(np.frombuffer(row[3], dtype=token))
        small = np.uint16 if len(row[2]) == 2 * len(tokens[-1]) else np.uint32
        owners.append(np.frombuffer(row[2], dtype=small).astype(np.int64) + at)
        counts.append(np.frombuffer(row[4], dtype=count))
        at += len(keys[-1])
    keys, at, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return keys, np.concatenate(sizes)[at], inverse[np.concatenate(owners)], np.concatenate(tokens), np.concatenate(counts)


def _cut(fragments: int):
    """Cuts the sets of texts into fragments of the order of all shingles."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                pairs = shingle_pairs(data, offsets)
                sizes, keys = _sets(pairs, len(offsets) - 1)
                place = (pairs >> np.uint64(32)) * np.uint64(fragments)
                token = (place & _LOW) + ((pairs >> np.uint64(16) & np.uint64(0xFFFF)) * np.uint64(fragments) >> np.uint64(16))
                yield _pack((place >> np.uint64(32)).astype(np.int64), (pairs & _TEXT).astype(np.int64), token.astype(np.uint32), np.zeros(len(pairs), dtype=np.uint8)[:0], keys, sizes)
    return cut


def _count_shared(bins: int):
    """Within a fragment, finds the shingles of two or more sets, and deals them out by set."""
    def count(rows: pa.Table) -> pa.Table:
        fragment = rows.column("part")[0].as_py()
        keys, sizes, owners, tokens, _ = _unpack(rows, np.uint32, np.uint8)
        pairs = np.unique(tokens.astype(np.uint64) << np.uint64(32) | owners.astype(np.uint64))
        tokens, owners = pairs >> np.uint64(32), (pairs & _LOW).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(tokens)) + 1]) if len(tokens) else np.zeros(0, dtype=np.int64)
        runs = np.diff(np.concatenate([starts, [len(tokens)]]))
        often = np.repeat(runs, runs)
        shared = often > 1
        owners, tokens, often = owners[shared], tokens[shared] | np.uint64(fragment << 32), often[shared].astype(np.uint32)
        part = keys[owners] % bins
        order = np.argsort(part, kind="stable")
        return pa.Table.from_batches([_pack(part[order], owners[order], tokens[order], often[order], keys, sizes)])
    return count


def _rarest(rows: pa.Table) -> pa.Table:
    """For the sets that share enough of their shingles, the rarest of these: as many as have to
    include a common one if another set is similar."""
    keys, sizes, owners, tokens, often = _unpack(rows, np.uint64, np.uint32)
    shared = np.bincount(owners, minlength=len(keys))
    sizes = sizes.astype(np.int64)
    enough = 100 * shared >= PERCENT * sizes
    kept = enough[owners]
    owners, tokens, often = owners[kept], tokens[kept], often[kept]
    order = np.lexsort((tokens, often, owners))
    owners, tokens = owners[order], tokens[order]
    place = np.arange(len(owners)) - np.searchsorted(owners, owners)
    first = place <= (sizes + (-PERCENT * sizes // 100) - (sizes - shared))[owners]
    return pa.table({"token": pa.array(tokens[first].astype(np.int64)), "key": pa.array(keys[owners[first]])})


def _link(rows: pa.Table) -> pa.Table:
    """Links between the sets of some texts: enough of them to connect all that are similar."""
    keys, tokens, owners, at = [], [], [], 0
    texts = rows.column("text").combine_chunks() if isinstance(rows.column("text"), pa.ChunkedArray) else rows.column("text")
    for row, data, offsets in text_slices(texts):
        pairs = shingle_pairs(data, offsets)
        tokens.append(pairs >> np.uint64(16))
        owners.append((pairs & _TEXT).astype(np.int64) + row)
    keys, at = np.unique(rows.column("key").to_numpy(), return_index=True)
    place = np.full(len(rows), -1)
    place[at] = np.arange(len(keys))
    owners, tokens = place[np.concatenate(owners)], np.concatenate(tokens)
    tokens, owners = tokens[owners >= 0], owners[owners >= 0]
    _, tokens, often = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.lexsort((tokens, often[tokens], owners))
    tokens, owners = tokens[order], owners[order]
    first = np.searchsorted(owners, np.arange(len(keys) + 1))
    sizes = np.diff(first)
    # Sets by each of their rarest shingles, as far as another set has that as well.
    rare = np.arange(len(owners)) - first[owners] <= (sizes + (-PERCENT * sizes // 100))[owners]
    rare &= often[tokens] > 1
    by_token = np.argsort(tokens[rare], kind="stable")
    holders = owners[rare][by_token]
    bounds = np.searchsorted(tokens[rare][by_token], np.arange(len(often) + 1))
    component, mark, found = np.arange(len(keys)), np.zeros(len(often), dtype=bool), []
    open_tokens = np.diff(bounds) > 1
    for one in range(len(keys)):
        if one % 64 == 0 and len(holders):
            filled = np.flatnonzero(np.diff(bounds))
            low, high = (f.reduceat(component[holders], bounds[filled]) for f in (np.minimum, np.maximum))
            open_tokens[filled] = low < high
        own = tokens[first[one]:first[one + 1]]
        ask = own[:sizes[one] + (-PERCENT * sizes[one] // 100) + 1]
        ask = ask[open_tokens[ask]]
        if not len(ask):
            continue
        others = np.unique(np.concatenate([holders[bounds[t]:bounds[t + 1]] for t in ask]))
        others = others[(others > one) & (component[others] != component[one])]
        others = others[100 * np.minimum(sizes[others], sizes[one]) >= PERCENT * np.maximum(sizes[others], sizes[one])]
        if not len(others):
            continue
        mark[own] = True
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        members = np.arange(ends[-1]) + np.repeat(first[others] - ends + lengths, lengths)
        common = np.add.reduceat(mark[tokens[members]].astype(np.int64), ends - lengths)
        mark[own] = False
        linked = others[100 * common >= PERCENT * (lengths + sizes[one] - common)]
        if len(linked):
            found.append((np.full(len(linked), keys[one]), keys[linked]))
            component[np.isin(component, component[linked])] = component[one]
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _compare(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the sets of each cluster. ``members`` has one document for each set.

    Small clusters share a task. A cluster beyond ``TASK_SHINGLES`` is dealt into blocks, and
    each two blocks meet in one task.
    """
    clusters = members.groupBy("cluster").agg((F.sum("size") / TASK_SHINGLES).cast("int").alias("_more"), F.sum("size").alias("_all"))
    bins = int((clusters.where("_more = 0").agg(F.sum("_all")).first()[0] or 0) * 4 // TASK_SHINGLES) + docs.sparkSession.sparkContext.defaultParallelism
    block = F.pmod(F.xxhash64("key"), F.col("_more") + 1)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_more").cast("long")))
    dealt = members.join(clusters, "cluster").withColumns({"_block": block}).withColumn("_other", other).select(
        "key", "_text_hash", "_id", F.when(F.col("_more") == 0, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("_group"),
        F.when(F.col("_more") == 0, -1).otherwise(F.least("_block", "_other")).alias("_low"), F.greatest("_block", "_other").alias("_high"))
    dealt = cut_lineage(dealt)
    picked = F.broadcast(dealt) if dealt.count() <= BROADCAST_DOCUMENTS else dealt
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    joined = texts.join(picked, (texts["_hash"] == picked["_text_hash"]) & texts["doc_id"].eqNullSafe(picked["_id"]))
    return joined.select("key", "text", "_group", "_low", "_high").groupBy("_group", "_low", "_high").applyInArrow(_link, "a bigint, b bigint")


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included. Two
    documents are linked if their sets of five-word shingles (lower-cased A-Z; all words if there
    are fewer) overlap by 75 % or more of their union. Texts without words are linked with
    nothing. Rows that repeat a ``doc_id`` are documents of their own; a NULL ``doc_id`` is reported
    as NULL and takes part in links.
    """
    docs = docs.select("doc_id", "text")
    sets = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("_text_hash"), shingle_set("text").alias("_set")).select("doc_id", "_text_hash", "_set.*"))
    total = sets.agg(F.sum("size")).first()[0] or 0
    parts = int(total // TASK_SHINGLES) + 2 * docs.sparkSession.sparkContext.defaultParallelism
    fragments = docs.where("text IS NOT NULL").select("text").mapInArrow(_cut(parts), _PACKED)
    shared = fragments.groupBy("part").applyInArrow(_count_shared(parts), _PACKED)
    rarest = cut_lineage(shared.groupBy("part").applyInArrow(_rarest, "token bigint, key bigint"))
    least = rarest.groupBy("token").agg(F.min("key").alias("b"))
    clusters = connected_components(rarest.join(least, "token").select(F.col("key").alias("a"), "b"))
    one = F.min(F.struct(F.col("_text_hash"), F.col("doc_id").alias("_id"), "size")).alias("_one")
    members = sets.where("size > 0").groupBy("key").agg(one).select("key", "_one.*").join(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")), "key")
    groups = connected_components(_compare(members, docs)).select(F.col("node").alias("key"), "component")
    grouped = sets.join(groups, "key", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("_component"))
    filled = F.col("n_shingles") > 0
    smallest = grouped.where(filled).groupBy("_component").agg(F.min("doc_id").alias("_smallest"))
    joined = grouped.where(filled).join(smallest, "_component").select("doc_id", "n_shingles", F.col("_smallest").alias("component_id"))
    return joined.unionByName(grouped.where(~filled).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

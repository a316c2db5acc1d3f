"""Log probability of documents under a byte model learned by context-tree weighting.

Every byte is eight binary decisions. For each decision, all contexts from none to the last
``DEPTH`` bytes have Krichevsky-Trofimov estimates, and the tree weighs them by how well they
coded the training text. The first two bytes of a word are its beginning: their contexts reach
into the word before it, up to ``LEAD`` bytes. The contexts of later bytes reach back to the start
of their own word. So trees are grown from the counts of words and of beginnings, each different
one is scored once, and documents sum up the scores of theirs.

One tree is grown for each kind of training text, such as a language. A document's probability
is the average over the trees, each weighed by its share of the training documents, so which
kind a document is of need not be known: its own words decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.text_bytes import LOWER, SLICE_ROWS, RangeHashes, find_words, text_slices
from starhouse.runtime import new_run_folder

#: Bytes of context. With the byte that follows, they fit into one 64-bit number.
DEPTH = 6

#: Bytes of the word before that the contexts of a word's beginning see. Beginnings are far fewer
#: than pairs of neighbouring words, so they are worth counting before any shuffle.
LEAD = 3

#: At most this many trees are grown. The kinds with the fewest documents share the last one.
TREES = 6

#: Decisions' contexts that a task weighs at a time, about.
TASK_GRAMS = 250_000

#: Words whose bytes are looked up together, so that a byte that many share in the same context
#: is asked for once. Their numbers have 16 bits.
WORDS_LISTED = 60_000
#: Words and beginnings of texts that are listed together.
ENTRIES_LISTED = 4_000_000

_LISTED = "slice bigint, item bigint, owners binary"

#: A text's end. Being white space, it can't be mistaken for a word.
END = b"\n"
SPACE = 32
_END_HASH = int(RangeHashes(np.frombuffer(END, dtype=np.uint8)).of(np.array([0]), np.array([1])).view(np.int64)[0])

_small = np.array([math.lgamma(n + 0.5) for n in range(32)]), np.array([math.lgamma(n + 1) for n in range(32)])


def _log_gamma(counts: np.ndarray, half: bool) -> np.ndarray:
    """Log gamma function of counts plus a half or one."""
    x = np.maximum(counts, 31) + (0.5 if half else 1.0)
    large = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
    return np.where(counts < 32, _small[0 if half else 1][np.minimum(counts, 31).astype(np.int64)], large)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with so many zeros and ones."""
    return _log_gamma(zeros, True) + _log_gamma(ones, True) - _log_gamma(zeros + ones, False) - math.log(math.pi)


def _per_key(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of each column of ``values`` by key."""
    return np.column_stack([np.bincount(at, column, size) for column in values.T])


class _Level:
    """Decisions of one context length: their counts, their estimates and the weight of these.
    There is one column for each tree."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray, counts: np.ndarray):
        self.keys, self.at = np.unique(keys, return_inverse=True)
        ones = _per_key(self.at, counts * bits[:, None], len(self.keys))
        every = _per_key(self.at, counts, len(self.keys))
        self.log = self.estimate = _log_estimate(every - ones, ones)
        self.one = (ones + 0.5) / (every + 1)
        self.own = np.ones_like(ones)

    def weigh(self, longer: np.ndarray) -> None:
        """Mix the estimates with the log probabilities that the longer contexts reached together."""
        self.own = 1 / (1 + np.exp(np.clip(longer - self.estimate, -700, 700)))
        self.log = np.logaddexp(self.estimate, longer) - math.log(2)


def _predict(level: tuple[np.ndarray, np.ndarray], at: np.ndarray, bits: np.ndarray, longer: np.ndarray | float) -> np.ndarray:
    """Probability of each bit, given that under the longer contexts."""
    own, one = level[0][at], level[1][at]
    return own * np.where(bits[:, None] == 1, one, 1 - one) + (1 - own) * longer


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte's eight decisions: context, the decision's place in the byte, and the bit."""
    symbols = (grams & 0xFF)[:, None]
    shifts = np.arange(7, -1, -1)
    places = (1 << np.arange(8)) | symbols >> (shifts + 1)
    return np.repeat(grams >> 8, 8), places.ravel(), (symbols >> shifts & 1).ravel()


def _levels(grams: np.ndarray, counts: np.ndarray, least: int, most: int) -> tuple[list[_Level], np.ndarray]:
    """Weighted levels of the context lengths from ``most`` down to ``least``, and the bits."""
    contexts, places, bits = _decisions(grams)
    counts = np.repeat(counts, 8, axis=0)
    levels: list[_Level] = []
    for length in range(most, least - 1, -1):
        level = _Level((contexts & (1 << 8 * length) - 1) << 8 | places, bits, counts)
        if levels:
            longer = levels[-1]
            parent = np.searchsorted(level.keys, (longer.keys >> 8 & (1 << 8 * length) - 1) << 8 | longer.keys & 0xFF)
            level.weigh(_per_key(parent, longer.log, len(level.keys)))
        levels.append(level)
    return levels, bits


def _columns(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The columns ``name``0, ``name``1 and so on, side by side."""
    return np.column_stack([np.asarray(rows.column(c), dtype=np.float64) for c in rows.schema.names if c.startswith(name)])


def _named(name: str, values: np.ndarray) -> dict[str, pa.Array]:
    return {f"{name}{k}": pa.array(column) for k, column in enumerate(values.T)}


def _reached(rows: pa.Table) -> pa.Table:
    """Log probability reached by the contexts of two and more bytes, by their last byte and the decision."""
    levels, _ = _levels(rows.column("gram").to_numpy(), _columns(rows, "count"), 2, DEPTH)
    keys, at = np.unique((levels[-1].keys >> 8 & 0xFF) << 8 | levels[-1].keys & 0xFF, return_inverse=True)
    return pa.table({"key": pa.array(keys), **_named("log", _per_key(at, levels[-1].log, len(keys)))})


def _score_grams(short: dict[str, np.ndarray]):
    """Scores every byte in its context. ``short`` has the levels of no and of one byte of context."""
    def score(rows: pa.Table) -> pa.Table:
        grams = rows.column("gram").to_numpy()
        levels, bits = _levels(grams, _columns(rows, "count"), 2, DEPTH)
        chance: np.ndarray | float = 0.5
        for level in levels:
            chance = _predict((level.own, level.one), level.at, bits, chance)
        contexts, places, _ = _decisions(grams)
        for name, wanted in (("one", (contexts & 0xFF) << 8 | places), ("none", places)):
            keys, *level = short[name]
            chance = _predict(level, np.searchsorted(keys, wanted), bits, chance)
        return pa.table({"item": pa.array(grams), "packed": _packed(np.log10(chance).reshape(len(grams), 8, -1).sum(axis=1))})
    return score


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of ``data``, then an end, each followed by what lies between it and the next."""
    bounds = np.column_stack([np.append(starts, len(data)), np.append(ends, len(data) + 1)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), bounds.size - 1, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes() + END)])


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its second byte behind the context: its first byte, a space and the end of the
    word before. For each text, its end behind a space and the end of the last word. A word of one
    byte has the space after it as its second."""
    tails = np.zeros(len(starts) + 1, dtype=np.int64)
    for back in range(1, LEAD + 1):
        at = ends - back
        tails[:-1] |= np.where(at >= starts, data[np.maximum(at, 0)], 0).astype(np.int64) << 8 * (back - 1)
    filled = np.diff(first) > 0
    before = np.arange(len(starts)) - 1
    before[first[:-1][filled]] = -1
    second = np.where(ends - starts > 1, data[np.minimum(starts + 1, len(data) - 1)], SPACE).astype(np.int64)
    words = tails[before] << 24 | SPACE << 16 | data[starts].astype(np.int64) << 8 | second
    return words, tails[np.where(filled, first[1:] - 1, -1)] << 16 | SPACE << 8 | END[0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and beginnings of each slice of texts with their number in training texts, by kind.
    Texts of kind -1 are not learned from; what they hold counts 0."""
    for batch in batches:
        kinds = np.asarray(batch.column("kind"), dtype=np.int64)
        for row, data, offsets in text_slices(batch.column("text")):
            starts, ends, first = find_words(data, offsets)
            data, own = LOWER[data], kinds[row:row + len(offsets) - 1]
            _, at, inverse = np.unique(RangeHashes(data).of(starts, ends), return_index=True, return_inverse=True)
            pairs, counts = np.unique(inverse * (TREES + 1) + np.repeat(own, np.diff(first)) + 1, return_counts=True)
            texts = np.bincount(own + 1, minlength=TREES + 1)
            begun = np.concatenate(_beginnings(data, starts, ends, first)) * (TREES + 1) + np.concatenate([np.repeat(own, np.diff(first)), own]) + 1
            begun, often = np.unique(begun, return_counts=True)
            kind = np.concatenate([pairs % (TREES + 1), np.arange(TREES + 1), begun % (TREES + 1)]) - 1
            wanted = np.concatenate([at[pairs // (TREES + 1)], np.full(TREES + 1, len(starts))])
            yield pa.RecordBatch.from_pydict({
                "word": pa.concat_arrays([_cut(data, starts, ends).take(pa.array(2 * wanted)), pa.nulls(len(begun), pa.binary())]),
                "beginning": pa.concat_arrays([pa.nulls(len(wanted), pa.int64()), pa.array(begun // (TREES + 1))]),
                "kind": pa.array(kind, pa.int32()), "count": pa.array(np.where(kind < 0, 0, np.concatenate([counts, texts, often])), pa.int64())})


def _bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value begins, with the end of the last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _spell(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stands for each word or beginning in lists; and every byte behind its context, with the
    row it belongs to. Words are spelled from their third byte on, with the space after them."""
    data, bounds = _bytes(rows.column("word"))
    starts, lengths = bounds[:-1], np.diff(bounds)
    keys = RangeHashes(data).of(starts, starts + np.maximum(lengths - 1, np.minimum(lengths, 1))).view(np.int64)
    owners, begins = np.repeat(np.arange(len(rows)), lengths), np.repeat(starts, lengths)
    place = np.flatnonzero(np.arange(len(data)) - begins > 1)
    owners, begins = owners[place], begins[place]
    grams = data[place].astype(np.int64)
    for back in range(1, DEPTH + 1):
        before = place - back
        byte = np.where(before >= begins, data[np.maximum(before, 0)], np.where(before == begins - 1, SPACE, 0))
        grams |= byte.astype(np.int64) << 8 * back
    begun = np.flatnonzero(rows.column("word").is_null().to_numpy(zero_copy_only=False))
    second = rows.column("beginning").drop_null().to_numpy()
    keys[begun] = second
    word = second & 0xFF != END[0]
    return keys, np.concatenate([owners, begun, begun[word]]), np.concatenate([grams, second, second[word] >> 8])


def _planes(lengths: np.ndarray) -> np.ndarray:
    """Where the two bytes of each number go if every list has all low bytes first, then all high ones."""
    lengths = lengths.astype(np.int32)
    starts = np.repeat(np.cumsum(lengths, dtype=np.int32) - lengths, lengths)
    low = np.arange(len(starts), dtype=np.int32) + starts
    return np.column_stack([low, low + np.repeat(lengths, lengths)]).ravel()


def _listed(number: int, items: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Every different item with the owners that have it, as often as they have it, and one row
    with the owners' keys instead of an item. ``number`` tells lists of one task apart. An owner is
    stored as its distance from the one before, high bytes apart, as these are mostly 0 and compress well."""
    order = np.argsort(items, kind="stable")
    items, owners = items[order], owners[order].astype(np.uint16)
    at = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]])) if len(items) else np.zeros(0, dtype=np.int64)
    steps = np.diff(owners, prepend=owners[:1])
    steps[at] = owners[at]
    bounds = np.concatenate([at, [len(items)]]).astype(np.int32) * 2
    packed = np.empty(2 * len(items), dtype=np.uint8)
    packed[_planes(np.diff(bounds) // 2)] = steps.view(np.uint8)
    lists = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(packed.tobytes())])
    lists = pa.concat_arrays([lists, pa.array([keys.astype(np.int64).tobytes()], pa.binary())])
    items = pa.concat_arrays([pa.array(items[at].astype(np.int64)), pa.nulls(1, pa.int64())])
    slices = pa.array(np.full(len(items), TaskContext.get().partitionId() << 32 | number))
    return pa.RecordBatch.from_arrays([slices, items, lists], ["slice", "item", "owners"])


def _layout(trees: int, counted: bool) -> np.dtype:
    """How a packed value holds a word's count, if any, and its score under each tree."""
    return np.dtype([("count", "<i8")] * counted + [("logs", "<f4", (trees,))])


def _packed(logs: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Each row of scores, after its count if there are counts, as one short binary value."""
    rows = np.zeros(len(logs), dtype=_layout(logs.shape[1], counts is not None))
    rows["logs"] = logs
    if counts is not None:
        rows["count"] = counts
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(rows.tobytes())])


def _add_up(rows: pa.Table, layout: np.dtype, width: int, score: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The owners' keys of ``width`` numbers, and for each the sums of what ``score`` makes of its
    items' packed values."""
    title = int(np.flatnonzero(rows.column("packed").is_null().to_numpy())[0])
    owners, bounds = _bytes(rows.column("owners"))
    start, end = bounds[title:title + 2]
    keys = owners[start:end].copy().view(np.int64).reshape(-1, width)
    lengths = np.delete(np.diff(bounds), title) // 2
    steps = np.concatenate([owners[:start], owners[end:]])[_planes(lengths)].view(np.uint16)
    reached = np.concatenate([[0], np.cumsum(steps, dtype=np.uint16)]).astype(np.uint16)
    owners = reached[1:] - np.repeat(reached[np.cumsum(lengths) - lengths], lengths)
    values = score(_bytes(rows.column("packed"))[0].copy().view(layout))
    sums = [np.bincount(owners, np.repeat(column, lengths), len(keys)) for column in values.T]
    return keys, np.column_stack(sums)


def _in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches, at most ``WORDS_LISTED`` together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), WORDS_LISTED):
            part = batch.slice(start, WORDS_LISTED)
            if sum(map(len, held)) + len(part) > WORDS_LISTED:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes behind their contexts that occur in some tens of thousands of words and beginnings,
    whose keys are what stands for them, with their counts."""
    for number, words in enumerate(_in_lists(batches)):
        keys, owners, grams = _spell(words)
        yield _listed(number, grams, owners, np.column_stack([keys, words.column("total").to_numpy()]))


def _score_words(trees: int):
    """Adds up the scores of the bytes of each word or beginning."""
    def score(rows: pa.Table) -> pa.Table:
        keys, logs = _add_up(rows, _layout(trees, False), 2, lambda values: values["logs"])
        return pa.table({"item": pa.array(keys[:, 0]), "packed": _packed(logs, keys[:, 1])})
    return score


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows its context, for some of the words."""
    for batch in batches:
        _, owners, grams = _spell(batch)
        grams, at = np.unique(grams, return_inverse=True)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(grams), **_named("count", _per_key(at, _columns(batch, "count")[owners], len(grams)))})


def _sums(rows: DataFrame, by, name: str) -> DataFrame:
    return rows.groupBy(by).agg(*[F.sum(c).alias(c) for c in rows.columns if c.startswith(name)])


def _short_levels(grams: DataFrame, reached: DataFrame) -> dict[str, tuple[np.ndarray, ...]]:
    """The levels of no and of one byte of context. They have at most 65,536 decisions."""
    counts = _sums(grams.withColumn("gram", F.col("gram").bitwiseAND(0xFFFF)), "gram", "count").toArrow()
    longer = _sums(reached, "key", "log").orderBy("key").toArrow()
    contexts, places, bits = _decisions(counts.column("gram").to_numpy())
    weights = np.repeat(_columns(counts, "count"), 8, axis=0)
    one, none = _Level((contexts & 0xFF) << 8 | places, bits, weights), _Level(places, bits, weights)
    one.weigh(_columns(longer, "log"))
    none.weigh(_per_key(np.searchsorted(none.keys, one.keys & 0xFF), one.log, len(none.keys)))
    return {"one": (one.keys, one.own, one.one), "none": (none.keys, none.own, none.one)}


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, ends and beginnings that occur in some texts: one list for about ``ENTRIES_LISTED``
    of them. A text's key comes with its numbers of tokens and of coded bytes."""
    number, items, owners, keys = 0, [], [], []
    for batch in batches:
        key = batch.column("key").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            count = len(offsets) - 1
            if items and (sum(map(len, items)) > ENTRIES_LISTED or sum(map(len, keys)) + count > SLICE_ROWS):
                yield _listed(number, *map(np.concatenate, (items, owners, keys)))
                number, items, owners, keys = number + 1, [], [], []
            starts, ends, first = find_words(data, offsets)
            data, texts = LOWER[data], np.arange(count) + sum(map(len, keys))
            items.append(np.concatenate([RangeHashes(data).of(starts, ends).view(np.int64), np.full(count, _END_HASH), *_beginnings(data, starts, ends, first)]))
            owners.append(np.tile(np.concatenate([np.repeat(texts, np.diff(first)), texts]).astype(np.uint16), 2))
            coded = np.concatenate([[0], np.cumsum(ends - starts + 1)])[first]
            keys.append(np.column_stack([key[row:row + count], np.diff(first) + 1, np.diff(coded) + 1]))
    if items:
        yield _listed(number, *map(np.concatenate, (items, owners, keys)))


def _score_texts(shares: np.ndarray, tokens: int, different: int):
    """Adds up the scores for each text of a slice, and averages the trees by their shares."""
    def known(entries: np.ndarray) -> np.ndarray:
        count = entries["count"]
        single = np.where(count < 0, 0, np.log10((np.maximum(count, 0) + 1) / (tokens + different + 1)))
        return np.column_stack([count > 0, single, entries["logs"]])

    def score(rows: pa.Table) -> pa.Table:
        keys, sums = _add_up(rows, _layout(len(shares), True), 3, known)
        logs = sums[:, 2:] + np.log10(shares)
        most = logs.max(axis=1, keepdims=True)
        total = most[:, 0] + np.log10((10.0 ** (logs - most)).sum(axis=1))
        return pa.table({"key": pa.array(keys[:, 0]), "n_tokens": pa.array(keys[:, 1]), "n_known": pa.array(sums[:, 0].astype(np.int64)),
                         "base_score": pa.array(sums[:, 1]), "score": pa.array(total), "bits_per_byte": pa.array(-total * math.log2(10) / keys[:, 2])})
    return score


#: With this setting, Spark removes the shuffle files of a query when it ends.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as written to the shared run folder, which takes less room than a checkpoint and
    than the shuffle files behind them."""
    spark = rows.sparkSession
    path, before = new_run_folder(spark, "context-tree"), spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.parquet(path)


def score_probability(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (``doc_id``, ``text``, ``learned``, ``kind``), learned from those with ``learned``.

    ``kind`` sorts the learned texts into trees; it is no input of a score. A text counts as its
    lower-cased (A-Z) words and one end. Returns, per row, ``doc_id``, ``learned``, ``n_tokens``,
    ``n_known`` (tokens that occur in a learned text), ``train_tokens``, ``base_score`` (single words,
    smoothed by one), ``score`` (the context trees) and ``bits_per_byte`` (the length of the code that
    ``score`` stands for, over the bytes of the words, one space after each and the end). A NULL text is an empty one, a NULL kind a
    kind of its own. If nothing is learned, all bits are even. ``docs`` should be read from files or
    a checkpoint, so that a retried task sees the same rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learned", F.lit(False)).alias("learned"), "kind")
    kinds = docs.where("learned").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(TREES + 1).collect()
    trees = range(max(1, min(len(kinds), TREES)))
    number = F.lit(len(trees) - 1)
    for k, kind in enumerate(kinds[:len(trees) - 1]):
        number = F.when(F.col("kind").eqNullSafe(kind["kind"]), k).otherwise(number)
    counted = docs.select("text", F.when(F.col("learned"), number).otherwise(-1).alias("kind")).mapInArrow(_count_words, "word binary, beginning bigint, kind int, count bigint")
    by_tree = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(f"count{k}") for k in trees]
    words = _stored(counted.groupBy("word", "beginning").agg(*by_tree))
    every = sum((F.col(f"count{k}") for k in trees), F.lit(0))
    tokens, different = words.where("beginning IS NULL").agg(F.coalesce(F.sum(every), F.lit(0)), F.count(F.when(every > 0, 1))).first()
    ends = words.where(F.col("word") == F.lit(bytearray(END))).drop("word", "beginning").first() or [0] * len(trees)
    shares = (np.array(ends, dtype=np.float64) + 0.5) / (sum(ends) + 0.5 * len(trees))

    fields = lambda name: ", ".join(f"{name}{k} double" for k in trees)
    end = F.lit(bytearray(END))
    words = words.withColumn("total", F.when(F.col("beginning").isNull(), every).otherwise(-1)).withColumn("word", F.when(F.col("word") == end, end).otherwise(F.concat("word", F.lit(bytearray(b" ")))))
    grams = _stored(_sums(words.drop("total").mapInArrow(_count_grams, f"gram bigint, {fields('count')}"), "gram", "count"))
    parts = 4 * docs.sparkSession.sparkContext.defaultParallelism + grams.count() // TASK_GRAMS
    dealt = grams.withColumn("part", F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(parts)))
    short = {} if grams.isEmpty() else _short_levels(grams, dealt.groupBy("part").applyInArrow(_reached, f"key bigint, {fields('log')}"))
    scores = dealt.groupBy("part").applyInArrow(_score_grams(short), "item bigint, packed binary")
    # Words in order share their first bytes with their neighbours, which shortens the lists.
    listed = words.select("word", "beginning", "total").sortWithinPartitions("word", "beginning").mapInArrow(_list_grams, _LISTED)
    spelled = listed.join(scores, "item", "left").select("slice", "owners", "packed")
    scored = _stored(spelled.groupBy("slice").applyInArrow(_score_words(len(trees)), "item bigint, packed binary"))

    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    listed = keyed.select("key", "text").mapInArrow(_list_words, _LISTED).join(scored, "item", "left").select("slice", "owners", "packed")
    result = "key bigint, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"
    summed = listed.groupBy("slice").applyInArrow(_score_texts(shares, tokens, different), result).dropDuplicates(["key"])
    return keyed.select("doc_id", "learned", "key").join(summed, "key").select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")

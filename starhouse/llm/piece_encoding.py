"""SentencePiece BPE encoding and decoding with an existing model.

No piece of such a model reaches from other characters into a whitespace marker behind them. So a
text can be cut before every run of markers, and its marked words don't influence each other. The same
holds between any two characters that no piece has side by side, such as around line ends and most
punctuation. Each slice of texts is turned into a table of its distinct words; every word is
segmented once, and the ids are joined back by the words' positions.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from starhouse.llm.text_bytes import text_slices

#: Marks white space in pieces. Within this module a space stands for it.
MARKER = "▁"

#: Beyond this many words, a Python worker forgets the ids of those that it hasn't met since the last time.
REMEMBERED = 500_000


def _gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``chosen`` of ``values`` (run i lies between bounds i and i + 1) one after another, and their bounds."""
    sizes = np.diff(bounds)[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], sizes)], ends


class PieceBpe:
    """Encodes and decodes texts with the pieces of one model. Made once and sent to every worker."""

    def __init__(self, pieces: list[str], scores: list[float], special: list[bool], end: int):
        """``special`` marks pieces that no text contains, such as ids for the end or for single bytes (``<0x41>``)."""
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            raise ValueError("the model has pieces that reach over a whitespace marker")
        texts = [p.replace(MARKER, " ") for p in pieces]
        self.end = end
        self.ids = {t: i for i, t in enumerate(texts) if not special[i]}
        #: Whether some piece or character has two bytes side by side; by the first byte times 256 plus the second.
        self.together = np.zeros(1 << 16, dtype=bool)
        for piece in self.ids:
            data = np.frombuffer(piece.encode(), dtype=np.uint8).astype(np.int64)
            self.together[data[:-1] * 256 + data[1:]] = True
        self.together.reshape(256, 256)[:, 128:192] = True
        self.costs = {t: -scores[i] for t, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if special[i] and re.fullmatch("<0x[0-9A-F]{2}>", p)}
        surfaces = [b"" if special[i] else t.encode() for i, t in enumerate(texts)]
        for byte, i in self.bytes.items():
            surfaces[i] = bytes([byte])
        self.surfaces = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.surface_bounds = np.concatenate([[0], np.cumsum([len(s) for s in surfaces])])
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def segment(self, word: str) -> list[int]:
        """Ids of one marked word: the neighbours whose union costs least are joined first, the
        leftmost of equals before the others. Characters without a piece become their bytes."""
        size, costs = len(word), self.costs
        ends, starts = list(range(1, size + 1)), list(range(-1, size))  # of the symbol that starts or ends at a place
        heap = [(cost, i, i + 1, i + 2) for i in range(size - 1) if (cost := costs.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two has been joined to something else meanwhile
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (cost := costs.get(word[(left := starts[start]):end])) is not None:
                heapq.heappush(heap, (cost, left, start, end))
            if end < size and (cost := costs.get(word[start:(right := ends[end])])) is not None:
                heapq.heappush(heap, (cost, start, end, right))
        ids, at = [], 0
        while at < size:
            piece, at = word[at:ends[at]], ends[at]
            known = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie in ``data`` between ``offsets``, an end id behind each, and their bounds. Every
        text that isn't empty has to begin with a space."""
        first = np.zeros(len(data), dtype=bool)
        first[1:] = ~self.together[data[:-1].astype(np.uint16) << 8 | data[1:]]
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(first)
        bounds = np.append(starts, len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        distinct = words.dictionary.to_pylist()
        for word in distinct:
            if word not in self.known:
                self.known[word] = self.older.get(word) or array("i", self.segment(word.decode())).tobytes()
        segmented = [self.known[word] for word in distinct]
        table = np.frombuffer(b"".join(segmented), dtype=np.int32)
        ids, ends = _gather(table, np.cumsum([0, *map(len, segmented)]) // table.itemsize, words.indices.to_numpy())
        bounds = ends[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], self.end), bounds + np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts whose ids lie between ``bounds``, without the space that encoding put first, and their bounds."""
        data, ends = _gather(self.surfaces, self.surface_bounds, ids)
        bounds = ends[bounds]
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        starts = starts[data[starts] == 32]
        return np.delete(data, starts), bounds - np.searchsorted(starts, bounds)


def read_pieces(path: str) -> PieceBpe:
    """The pieces of a model file. The model has to leave texts as they are, but for a marker in front."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize("  Aäﬁ  b ") != "   Aäﬁ  b ".replace(" ", MARKER):
        raise ValueError("the model changes texts before it cuts them")
    ids = range(model.get_piece_size())
    return PieceBpe([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids], model.eos_id())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``pieces``: a struct of ``n_tokens``, ``ids`` (an end id last) and ``decoded``, the text of the ids.

    ``model_path`` is a model file on the machine that plans the job; its pieces, below 1 MB, are
    broadcast. A NULL text is encoded as an empty one, which has the end id only. In a decoded text
    a space stands for each whitespace marker that the text held itself. A column named ``pieces`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    columns = [c for c in docs.columns if c != "pieces"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            texts = pc.replace_substring(pc.fill_null(batch.column("text"), "").cast(pa.large_string()), MARKER, " ")
            marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
            for row, data, offsets in text_slices(marked):
                ids, bounds = bpe.encode(data, offsets)
                decoded, ends = bpe.decode(ids, bounds)
                count = len(offsets) - 1
                rows = batch.slice(row, count)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.StructArray.from_arrays(
                        [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                         pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(decoded)]).cast(pa.string())],
                        ["n_tokens", "ids", "decoded"])], [*columns, "pieces"])

    pieces = StructType().add("n_tokens", LongType()).add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    kept = docs.select(*columns)
    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("pieces", pieces)]))

"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

Most pre-tokens of ordinary text are themselves entries of the vocabulary. A minimal perfect
hash over the entries resolves those at once; only the others are merged, by a heap over
linked bytes, which takes O(n log n) steps for n bytes and so also handles very long ones.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: The split into pre-tokens that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pre-tokens that a Python worker remembers between texts; it starts anew beyond this.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries and their ranks from a file of base64 entries and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines) if entry}


class PerfectHash:
    """Maps n known byte strings to 0..n-1 with one small table and no stored keys.

    A string's hash chooses a bucket, and the bucket's displacement chooses its slot. Buckets
    are placed from the largest on, each with the first displacement that hits free slots only.
    A bucket of one string takes any slot that is left, which it names by a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        self.displacements = [0] * self.buckets
        groups: dict[int, list[tuple[int, int]]] = {}
        for key in keys:
            bucket, first, step = self._parts(key)
            groups.setdefault(bucket, []).append((first, step))
        taken = bytearray(self.size)
        order = sorted(groups.items(), key=lambda g: -len(g[1]))
        several = sum(len(members) > 1 for _, members in order)
        for bucket, members in order[:several]:
            shift = 0
            while True:
                slots = {self._slot(first, step, shift) for first, step in members}
                if len(slots) == len(members) and not any(taken[s] for s in slots):
                    break
                shift += 1
            self.displacements[bucket] = shift
            for slot in slots:
                taken[slot] = 1
        free = (slot for slot in range(self.size) if not taken[slot])
        for (bucket, _), slot in zip(order[several:], free):
            self.displacements[bucket] = -slot - 1

    def _parts(self, key: bytes) -> tuple[int, int, int]:
        digest = int.from_bytes(hashlib.blake2b(key, digest_size=12).digest(), "little")
        return (digest & 0xFFFFFFFF) % self.buckets, digest >> 32 & 0xFFFFFFFF, digest >> 64

    def _slot(self, first: int, step: int, shift: int) -> int:
        # The multiplication keeps slots of one bucket apart for every shift.
        return (first ^ (step + shift) * 0x9E3779B1 & 0xFFFFFFFF) * 0x85EBCA6B % 0xFFFFFFFB % self.size

    def __getitem__(self, key: bytes) -> int:
        """The slot of a known string; of any other string, some slot."""
        bucket, first, step = self._parts(key)
        shift = self.displacements[bucket]
        return -shift - 1 if shift < 0 else self._slot(first, step, shift)


class ByteBpe:
    """Encodes and decodes texts with one vocabulary. Made once and sent to every worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, bytes]] = [(b"", b"")] * len(ranks)
        for entry, rank in ranks.items():
            self.slots[self.hash[entry]] = (entry, rank.to_bytes(4, "little"))
        self.split = None
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"split": None, "known": {}}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: the neighbours whose union ranks lowest are joined first, the
        leftmost of equals before the others."""
        ranks, size = self.ranks, len(piece)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if not middle or middle >= size or after[middle] != end:
                continue  # one of the two has been joined to something else meanwhile
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                if (rank := ranks.get(piece[start:after[end]])) is not None:
                    heapq.heappush(heap, (rank, start, after[end]))
            if (left := before[start]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-token as little-endian 32-bit integers."""
        data = piece.encode()
        entry, rank = self.slots[self.hash[data]]
        return rank if entry == data else np.array(self.merge(data), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        self.split = self.split or regex.compile(PATTERN)
        if len(self.known) > REMEMBERED:
            self.known = {}
        pieces, known = self.split.findall(text), self.known
        for piece in set(pieces).difference(known):
            known[piece] = self.encode_piece(piece)
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that the ids stand for."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``encoded``: a struct of ``n_tokens``, ``ids`` (the ids as little-endian
    32-bit integers) and ``decoded`` (the bytes they decode to).

    ``ranks_path`` is a rank file on the machine that plans the job; its entries, a few MB, are
    broadcast. Special tokens are ordinary text. A NULL text is encoded as an empty one and has
    no ids. A column named ``encoded`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))
    columns = [c for c in docs.columns if c != "encoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [bpe.encode(text or "") for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.StructArray.from_arrays(
                        [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                        ["n_tokens", "ids", "decoded"])], [*columns, "encoded"])

    encoded = StructType().add("n_tokens", LongType()).add("ids", BinaryType()).add("decoded", BinaryType())
    kept = docs.select(*columns)
    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("encoded", encoded)]))

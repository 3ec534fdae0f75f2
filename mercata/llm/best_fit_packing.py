"""Pack token ids into sequences of one length by best fit, longest segments first.

Each task packs what it reads, in blocks of a bounded number of tokens, so
nothing is shuffled and memory does not depend on the size of a partition. A
segment goes to the open sequence whose free room fits it most tightly; a
segment tree over the possible amounts of room finds it in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import slices
from mercata.llm.tokens import id_bytes, read_tokenizer

#: Tokens that a task packs together.
BLOCK_TOKENS = 4 << 20


class RoomTree:
    """Open sequences by free room, with a search for the least room that is enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = [0] * (2 * self.size)  # open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.filled[node] += by
            node //= 2

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``needed``."""
        node = needed + self.size
        while not self.filled[node]:
            while node & 1:  # the last leaf of a subtree: go up until there is one to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], room: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, none of which exceeds ``room``."""
    tree, sequences = RoomTree(room), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        free, sequence = tree.take(lengths[i]) or (room, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if free > lengths[i]:
            tree.add(free - lengths[i], sequence)
    return sequences


def pack_best_fit(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, end: int = 50256,
                  pad: int = 50256) -> DataFrame:
    """One row per packed sequence of exactly ``length`` ids.

    Returns ``sequence_id``; ``ids``, one row of the id matrix as little-endian
    unsigned 32-bit numbers, filled up with ``pad``; ``cu_seqlens``, the cumulative
    lengths of its segments from 0 to the number of real tokens; ``positions``, each
    token's place in its segment, which starts again at 0 with every segment and in
    the padding; and ``doc_ids`` and ``starts``, each segment's document and the
    document's tokens before it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text is
    followed by the id ``end``, so a NULL or empty text is a segment of one token. A
    document longer than a sequence is cut into full segments and a rest, and no
    token is lost. Rows that repeat a ``doc_id`` are packed each by itself.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encode = id_bytes(tokenizer, end=end)
        steps = np.arange(length, dtype="int32")

        def block(segments: list[tuple]) -> Iterator[pa.RecordBatch]:
            out = []
            for members in best_fit_decreasing([len(ids) // 4 for *_, ids in segments], length):
                parts = [segments[i] for i in members]
                bounds = np.cumsum([0, *(len(ids) // 4 for *_, ids in parts)]).astype("int32")
                used = int(bounds[-1])
                row = b"".join(ids for *_, ids in parts)
                row += np.full(length - used, pad, "<u4").tobytes()
                begins = np.append(bounds[:-1], used)
                positions = steps - np.repeat(begins, np.diff(np.append(begins, length))).astype("i4")
                out.append((row, bounds.tolist(), positions, [d for d, *_ in parts],
                            [s for _, s, _ in parts]))
            for i in range(0, len(out), 256):
                ids, bounds, places, *rest = zip(*out[i:i + 256])
                starts = np.arange(0, length * len(ids) + 1, length, dtype="int32")
                yield pa.record_batch(
                    [pa.array(ids, pa.binary()), pa.array(bounds, pa.list_(pa.int32())),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(places))),
                     *(pa.array(c, pa.list_(pa.int64())) for c in rest)], names=names)

        held, tokens = [], 0
        for batch in slices(batches, 1 << 20):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encode([t or "" for t in batch["text"].to_pylist()])):
                for start in range(0, len(ids) // 4, length):
                    held.append((doc_id, start, ids[4 * start:4 * (start + length)]))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from block(held)
                    held, tokens = [], 0
        yield from block(held)

    names = ["ids", "cu_seqlens", "positions", "doc_ids", "starts"]
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, "ids binary, cu_seqlens array<int>, positions array<int>, "
                              "doc_ids array<bigint>, starts array<bigint>")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "*"))


def write_packed(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet; each file holds consecutive rows of the id matrix."""
    sequences.write.parquet(path)


def id_matrix(ids: list[bytes]):
    """The ``ids`` of some packed sequences as a NumPy matrix, one row per sequence."""
    import numpy as np

    return np.frombuffer(b"".join(ids), "<u4").reshape(len(ids), -1)

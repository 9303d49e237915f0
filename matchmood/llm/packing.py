"""Pack documents into training sequences by harmonic classes.

A piece of length l belongs to class k = capacity // l, and a sequence of class k takes exactly k pieces.  Each task
fills the sequences of its own documents, so nothing is shuffled and no worker waits for another.  To leave little
padding, a document is cut into whole sequences, then halves, quarters and so on, which fill their classes to the
last id; only its short rest leaves a gap.  What stays open at a task's end is packed together, longest piece first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.blocks import NO_ID, real_id
from matchmood.llm.token_ids import token_ids

#: The shortest piece that a document is cut into on purpose; the rest of a document may be shorter.
SHORTEST_CUT = 128


def cut_lengths(n: int, capacity: int, shortest: int = SHORTEST_CUT) -> list[int]:
    """Lengths of a document's pieces, in order."""
    pieces, rest = [capacity] * (n // capacity), n % capacity
    size = capacity // 2
    while size >= shortest and rest:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


class Packer:
    """Sequences of one task; pieces are tuples whose last item is their length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple) -> list[tuple] | None:
        """Put a piece into its class; returns the pieces of a sequence that is now full."""
        k = self.capacity // piece[-1]
        self.open[k].append(piece)
        return self.open.pop(k) if len(self.open[k]) == k else None

    def rest(self) -> Iterator[list[tuple]]:
        """The sequences of all that is still open, each piece in the first sequence with room."""
        bins: list[tuple[int, list[tuple]]] = []
        for piece in sorted((p for group in self.open.values() for p in group), key=lambda p: -p[-1]):
            for i, (room, group) in enumerate(bins):
                if piece[-1] <= room:
                    group.append(piece)
                    bins[i] = (room - piece[-1], group)
                    break
            else:
                bins.append((self.capacity - piece[-1], [piece]))
        yield from (group for _, group in bins)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
         capacity: int = 2048) -> DataFrame:
    """Encode every text, append ``end_id``, and pack all ids into sequences of at most ``capacity``.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset in that sequence.  Null and empty texts hold the end id
    alone; each repeated row is packed; a missing doc_id stays null.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("length", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, packer = token_ids(tokenizer_file), Packer(capacity)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(group: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for piece in group:
                rows.append((*piece, number, offset))
                offset += piece[-1]
            number += 1

        def made() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(fields)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))
            rows.clear()
            return batch

        for batch in batches:
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids, start = ids_of.of(value.as_py() or "") + end, 0
                for length in cut_lengths(n := len(ids) // 4, capacity):
                    if full := packer.add((key, start, ids[4 * start : 4 * (start + length)], n, length)):
                        close(full)
                    start += length
                if len(rows) >= 10_000:
                    yield made()
        for group in packer.rest():
            close(group)
        yield made()

    given = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, start long, ids binary, doc_tokens long, length long, sequence_id long, offset long"
    return given.mapInArrow(run, schema).select(real_id(), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")

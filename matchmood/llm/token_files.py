"""Token shards: frequency-ranked ids in a byte-aligned code of variable length.

A shard file holds blocks one after the other.  In a block, the most frequent id gets rank 0 and so on, and each
rank takes one to four bytes.  The lengths stand apart from the data: a control byte describes four ranks, two
bits each, so a reader finds all of them by table lookup in numpy, without a loop over values.  A block is

* five little-endian 32-bit numbers: documents, ids, distinct ids, control bytes, data bytes;
* the documents' ids (64 bits) and numbers of token ids (32 bits), the distinct ids by rank (32 bits);
* the control bytes, then the data bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.blocks import NO_ID, real_id
from matchmood.llm.files import new_file, open_file
from matchmood.llm.memory import forget
from matchmood.llm.token_ids import token_ids

#: Token ids after which a block is closed.
BLOCK_IDS = 1_000_000
#: For each control byte, which of the 4 x 4 bytes of its ranks are in the data.
PRESENT = np.arange(4) <= ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3)[:, :, None]


def write_block(out: BinaryIO, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> None:
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    used = np.flatnonzero(counts)
    by_rank = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank_of[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4, 4)[PRESENT[control]]
    out.write(np.array([len(doc_ids), len(ids), len(by_rank), len(control), len(data)], "<u4").tobytes())
    for part in (np.array(doc_ids, "<i8"), np.array(lengths, "<u4"), by_rank, control, data):
        out.write(part.tobytes())


def read_blocks(source: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of token ids, and all token ids, block by block."""
    while head := source.read(20):
        docs, n, distinct, controls, size = np.frombuffer(head, "<u4").tolist()
        doc_ids, lengths, by_rank, control, data = (np.frombuffer(source.read(k * np.dtype(t).itemsize), t) for k, t in (
            (docs, "<i8"), (docs, "<u4"), (distinct, "<u4"), (controls, "u1"), (size, "u1")))
        ranks = np.zeros((controls, 4, 4), np.uint8)
        ranks[PRESENT[control]] = data
        yield doc_ids, lengths, by_rank[ranks.reshape(-1).view("<u4")[:n]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", files: int | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, and write shards in ascending doc_id order below ``folder``.

    Returns the shards in order: path, documents, ids, and start (ids in all shards before it).  Null and empty texts
    hold the end id alone; rows without an id come last; repeated rows are all written.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, path = token_ids(tokenizer_file), f"{folder}/part-{TaskContext.get().partitionId():06d}.tokens"
        n_docs = n_ids = 0
        first = None
        with new_file(path) as out:
            held: tuple[list[int], list[bytes]] = ([], [])
            size = 0

            def close() -> None:
                write_block(out, held[0], [len(x) // 4 for x in held[1]], np.frombuffer(b"".join(held[1]), "<u4"))
                held[0].clear()
                held[1].clear()

            for batch in batches:
                for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = ids_of.of(value.as_py() or "") + end
                    first = key if first is None else first
                    held[0].append(key)
                    held[1].append(ids)
                    n_docs, n_ids, size = n_docs + 1, n_ids + len(ids) // 4, size + len(ids) // 4
                    if size >= BLOCK_IDS:
                        close()
                        size = 0
            if held[0]:
                close()
        yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "documents": n_docs, "ids": n_ids}] if n_docs else [],
                                         pa.schema({"path": pa.string(), "first": pa.int64(), "documents": pa.int64(), "ids": pa.int64()}))

    # One small row a shard: the driver adds up how many ids lie before each.
    shards = ordered.mapInArrow(write, "path string, first long, documents long, ids long").collect()
    start, rows = 0, []
    for shard in sorted(shards, key=lambda x: x.path):
        rows.append((shard.path, shard.documents, shard.ids, start))
        start += shard.ids
    return spark.createDataFrame(rows, "path string, documents long, ids long, start long")


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document of the shards: doc_id, start (ids of all documents before it) and ids (little-endian
    unsigned 32-bit numbers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()  # the process may have encoded texts before; reading needs no encoder
        for batch in batches:
            for shard in batch.to_pylist():
                start = shard["start"]
                with open_file(shard["path"]) as source:
                    for doc_ids, lengths, ids in read_blocks(source):
                        ends = np.cumsum(lengths.astype(np.int64))
                        starts = ends - lengths
                        data = memoryview(ids.astype("<u4").tobytes())
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": doc_ids, "start": start + starts,
                            "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})
                        start += len(ids)

    spread = shards.repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary").select(real_id(), "start", "ids")

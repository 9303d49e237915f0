"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature holds 64 symbols of 16 bits, each the smallest of a document's shingle hashes under another hash function;
two documents differ in a symbol about as often as their sets differ.  The join finds every pair that differs in at
most 31 symbols: cut into 16 chunks of 4 symbols, such a pair has a chunk with at most one error (pigeonhole), so each
chunk is indexed four times, leaving out one symbol in turn.  Pairs with a similarity of 0.75 differ in 16 symbols on
average; about one in 100,000 of them differs in more than 31.

Candidates are confirmed on full shingle sets.  Groups are never turned into all their pairs: copies with equal sets
are collapsed first, an index entry links its documents with one of them, and within the candidates' components a pair
is compared only while its two sides aren't connected yet.  Large components are cut into slices that meet two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmood.llm.blocks import NO_ID, real_id
from matchmood.llm.components import connect, saved
from matchmood.llm.words import hash_runs, hash_words, mix

SYMBOLS, CHUNK = 64, 4
#: Symbols in which a candidate pair may differ: one less than two errors in every chunk.
MOST_ERRORS = 2 * SYMBOLS // CHUNK - 1
#: Shingles that one task holds from each of two slices of a component.
SLICE_SHINGLES = 4_000_000
FACTORS = np.random.default_rng(7).integers(1, 2**63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending; a shorter text is one shingle."""
    hashes = hash_words(text.lower().split())
    return np.unique(hash_runs(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    low = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(low, (FACTORS[:, None] * found[at : at + 4096]).min(axis=1), out=low)
    return (mix(low) >> np.uint64(48)).astype("<u2")


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key for every chunk and symbol left out of it."""
    chunks = mix(signatures.astype(np.uint64).reshape(len(signatures), -1, CHUNK) + (np.arange(SYMBOLS, dtype=np.uint64).reshape(-1, CHUNK) << np.uint64(16)))
    return mix(chunks.sum(axis=2, keepdims=True) - chunks + np.arange(SYMBOLS, dtype=np.uint64).reshape(-1, CHUNK)).reshape(len(signatures), -1)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def confirmed_links(ids: list[int], sets: list[np.ndarray], signatures: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents as all links of the given similarity would.  Documents on two different sides
    (0 and 1) are compared across only; with one side, all are compared."""
    label, members, links = list(range(len(ids))), [[i] for i in range(len(ids))], []
    sizes, across = np.array([len(s) for s in sets]), side.any() and not side.all()
    for x in range(1, len(ids)):
        near = (signatures[:x] != signatures[x]).sum(axis=1) <= MOST_ERRORS
        near &= 100 * np.minimum(sizes[:x], sizes[x]) >= percent * np.maximum(sizes[:x], sizes[x])
        if across:
            near &= side[:x] != side[x]
        for y in np.flatnonzero(near).tolist():
            if label[x] != label[y] and similar(sets[x], sets[y], percent):
                links.append((ids[x], ids[y]))
                to, of = sorted((label[x], label[y]), key=lambda k: -len(members[k]))
                for k in members[of]:
                    label[k] = to
                members[to] += members[of]
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id it is connected with) and kept (it is that one).

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of both.  Null texts and texts without
    words have no shingles and no links.  Rows that repeat an id come back once each, with the same component.  Rows
    without an id are compared like others, as the last id.
    """
    given = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x, width) for x in batch["text"].to_pylist()]
            both = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_a": both[:, 0], "set_b": both[:, 1],
                                              "signature": pa.array([signature(s).tobytes() for s in sets], pa.binary())})

    signed = saved(given.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    filled = signed.where("n_shingles > 0")
    equal = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    copies = filled.join(equal, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"), "n_shingles", "signature")
    firsts = saved(copies.where("a = b").select(F.col("a").alias("doc_id"), "n_shingles", "signature").dropDuplicates(["doc_id"]), "distinct-signatures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            keys = index_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(-1, SYMBOLS)).ravel()
            of = np.repeat(ids, SYMBOLS)
            order = np.lexsort((of, keys))
            keys, of = keys[order], of[order]
            new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
            low = of[np.flatnonzero(new)][np.cumsum(new) - 1]
            # Only the first document of a key stands for this batch; the others are linked with it under keys of their own.
            alone = np.where(new, keys, mix(of.astype(np.uint64) ^ mix(low.astype(np.uint64))))
            yield pa.RecordBatch.from_pydict({"key": alone.view(np.int64), "doc_id": of, "low": low})

    entries = firsts.select("doc_id", "signature").mapInArrow(index, "key long, doc_id long, low long")
    lowest = F.min("low").over(Window.partitionBy("key"))
    groups = connect(entries.select("doc_id", lowest.alias("low")).where("doc_id != low"), "doc_id", "low")
    groups = groups.union(groups.select("component", "component").distinct())

    members = firsts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    slices = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).cast("int").alias("slices"))
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")
    members = members.join(slices, "component").withColumn("slice", own).select(
        "doc_id", "signature", "component", "slice",
        F.when(F.col("slices") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component") + tasks).alias("task"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    members = members.withColumns({"i": F.least("slice", "other"), "j": F.greatest("slice", "other")}).drop("other")

    def confirm(table: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        frame = table.select(["component", "doc_id", "slice", "j"]).to_pandas()
        texts, signatures = table["text"], np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, SYMBOLS)
        for _, group in frame.sort_values("doc_id").groupby("component"):
            at = group.index.to_numpy()
            links += confirmed_links(group["doc_id"].tolist(), [shingles(texts[i].as_py(), width) for i in at.tolist()], signatures[at],
                                     (group["slice"] == group["j"]).to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = given.join(members, "doc_id")
    links = texts.groupBy("task", "i", "j").applyInArrow(confirm, "a long, b long")
    found = connect(links.union(copies.where("a != b").select("a", "b"))).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(real_id(), "n_shingles", F.nullif(component, F.lit(NO_ID)).alias("component_id"),
                                                       (component == F.col("doc_id")).alias("kept"))

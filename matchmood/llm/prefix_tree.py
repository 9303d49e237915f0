"""The tree of shared openings of conversations, found by peeling off last turns.

Conversations that begin with the same turns share a path from the root.  Sorted by their turns, the conversations below any node
stand side by side.  Each task takes a stretch of that order and starts at the deepest turn: conversations that end there join the
nodes that were left from below, equal neighbours become one node, its last turn is taken off, and the next depth follows.  Every
node is met once and sums up what lies below it on the way.

Only nodes at the two edges of a stretch can reach into another one.  They are passed on as rows of the same form and peeled in
fewer stretches, until one is left.  A conversation that a third of all users repeat is spread over many stretches, like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.blocks import NO_ID, real_id
from matchmood.llm.components import saved
from matchmood.llm.tables import ranges, spark_schema

#: Turns in a stretch, on average.
STRETCH_TURNS = 500_000
NO_ENDS = hashlib.sha256().hexdigest().encode()
SUMS = ("members", "children", "leaves", "saved")
#: Conversations, or all that is known of a node so far: hashes and words of its turns, smallest id, and sums.
ITEMS = pa.schema([("path", pa.binary()), ("words", pa.binary()), ("low", pa.int64()), *[(name, pa.int64()) for name in SUMS]])
#: Nodes (with their parent's key instead of its id if that one isn't complete), rows for the next round, and parts of lists of ids.
FOUND = pa.schema([("kind", pa.string()), ("stretch", pa.int64()), ("key", pa.binary()), ("depth", pa.int64()), ("parent_key", pa.binary()), ("parent_low", pa.int64()),
                   ("ends", pa.binary()), *ITEMS])


def in_order(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation from one row per turn: conv_id and turns (role and text, null as empty), by turn, null first."""
    said = F.struct(F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(turns.alias("turns"))


def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as the hashes of its first turn, its first two turns and so on, and the words of each turn."""
    for batch in batches:
        found = []
        for low, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            so_far, path, words = xxhash.xxh3_128(), [], []
            for turn in turns.as_py() or []:
                role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                so_far.update(b"%d %d " % (len(role), len(text)) + role + text)
                path.append(so_far.digest())
                words.append(len(text.split()))
            found.append((b"".join(path), np.array(words, "<i4").tobytes(), low, 1, 0, 0, 0))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*found), ITEMS)], schema=ITEMS)


def shared_turns(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before it; -1 for the first."""
    starts, both = np.cumsum(lengths) - lengths, np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(both)), both)
    step = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    same = (hashes[starts[row] + step] == hashes[starts[row + 1] + step]).all(axis=1)
    return np.r_[-1, np.bincount(row, same, len(both)).astype(np.int64)]


def found_rows(kind: str, stretch: int, **columns: object) -> pa.Table:
    """Rows of FOUND; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    columns |= {"kind": [kind] * n, "stretch": [stretch] * n}
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FOUND], schema=FOUND)


def peel(table: pa.Table, stretch: int, first_round: bool, last_round: bool) -> Iterator[pa.Table]:
    """Nodes of one stretch, whose rows are in order; unless it is the only one, nodes at its edges become rows for the next round."""
    path, words = table["path"].to_pylist(), table["words"].to_pylist()
    lengths = np.array([len(p) // 16 for p in path])
    starts, shared = np.cumsum(lengths) - lengths, shared_turns(np.frombuffer(b"".join(path), "<u8").reshape(-1, 2), lengths)
    turn_words = np.r_[np.frombuffer(b"".join(words), "<i4"), 0].astype(np.int64)
    row_low, row_sums = table["low"].to_numpy(), np.column_stack([table[c].to_numpy() for c in SUMS])
    by_length = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    key = lambda row, depth: path[row][16 * (depth - 1) : 16 * depth] if depth else b""

    # Nodes of the depth below: first row, smallest id, sums, whether they are complete, and hashes of the ids that end there.
    node, low, sums = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(SUMS)), np.int64)
    whole, ends = np.zeros(0, bool), np.zeros(0, object)
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[bounds[depth] : bounds[depth + 1]]
        rows = np.r_[node, ended]
        order = np.argsort(rows)
        new = shared[rows[order]] < depth
        begins, group = np.flatnonzero(new), np.empty(len(rows), np.int64)
        group[order] = np.cumsum(new) - 1
        passed_on = np.column_stack([sums[:, 0], np.ones(len(node), np.int64), sums[:, 2:]]) * whole[:, None]
        above, above_low = rows[order][begins], np.minimum.reduceat(np.r_[low, row_low[ended]][order], begins)
        above_sums = np.add.reduceat(np.concatenate([passed_on, row_sums[ended]])[order], begins)
        above_whole, above_ends = np.ones(len(above), bool), np.full(len(above), NO_ENDS, object)
        if not last_round:
            above_whole[0] &= above[0] > 0
            above_whole[-1] &= lengths[-1] < depth

        at = np.flatnonzero(whole)  # complete nodes know their parents now, unless these reach further
        if len(at):
            parents = [(int(above_low[g]), None) if above_whole[g] else (None, key(r, depth)) for g, r in zip(group[at], node[at])]
            yield found_rows("node", stretch, low=low[at], depth=[depth + 1] * len(at), key=[key(r, depth + 1) for r in node[at]], ends=ends[at],
                             parent_low=[p[0] for p in parents], parent_key=[p[1] for p in parents], **dict(zip(SUMS, sums[at].T)))
        if first_round:
            for g, a, b in ranges(group[len(node) :]):
                ids = b",".join(b"%d" % i for i in row_low[ended[a:b]].tolist() if i != NO_ID)
                if above_whole[g]:
                    above_ends[g] = hashlib.sha256(ids).hexdigest().encode()
                elif ids:
                    yield found_rows("ends", stretch, key=[key(above[g], depth)], low=[int(row_low[ended[a]])], ends=[ids])
        at = np.flatnonzero(~above_whole & (above_sums[:, 0] > 0))
        if len(at):
            yield found_rows("item", stretch, path=[path[r][: 16 * depth] for r in above[at]], words=[words[r][: 4 * depth] for r in above[at]],
                             key=[key(r, depth) for r in above[at]], low=above_low[at], **dict(zip(SUMS, above_sums[at].T)))

        node, low, sums, whole, ends = above, above_low, above_sums, above_whole, above_ends
        sums[:, 2] += sums[:, 1] == 0
        sums[:, 3] += (sums[:, 0] - 1) * (turn_words[starts[node] + depth - 1] if depth else 0)
    if last_round:
        yield found_rows("node", stretch, low=low, depth=[0], key=[b""], ends=ends, **dict(zip(SUMS, sums.T)))


def peel_stretches(items: DataFrame, parts: int, first_round: bool) -> DataFrame:
    """One round over all rows, cut into ``parts`` stretches."""
    rows = items.repartitionByRange(parts, "path", "low") if parts > 1 else items.coalesce(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, ITEMS)
        if len(table):
            for found in peel(table, TaskContext.get().partitionId(), first_round, parts == 1):
                yield from found.to_batches()

    return saved(rows.sortWithinPartitions("path", "low").mapInArrow(run, spark_schema(FOUND)), "peeled")


def hash_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each list of ids whose parts come one after the other; only one part is held at a time."""
    key, so_far = None, hashlib.sha256()
    made = lambda: pa.RecordBatch.from_pydict({"ends_key": pa.array([key], pa.binary()), "all_ends": pa.array([so_far.hexdigest()])})
    for batch in batches:
        for next_key, ids in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if next_key != key:
                if key is not None:
                    yield made()
                key, so_far = next_key, hashlib.sha256(ids)
            else:
                so_far.update(b"," + ids)
    if key is not None:
        yield made()


def prefix_nodes(conversations: DataFrame, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row per distinct opening of conversations (conv_id and turns, as ``in_order`` gives them).

    conv_id is the smallest of the conversations that begin so, depth the number of turns, and parent_conv_id the conv_id of the
    opening without its last turn.  n_convs counts the conversations, n_children the openings that are one turn longer, n_leaves
    those that no conversation continues, and saved_tokens the words that needn't be stored again when shared turns are stored
    once; both include all longer openings.  ends_sha256 is the hash of the ids of conversations that end there, in ascending
    order with commas between.

    Conversations without turns end at the root.  One without an id counts, but is in no list.  Repeated rows count each.  Without
    conversations there are no openings, not even a root.
    """
    given = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), "turns")
    items, rounds = saved(given.mapInArrow(paths, spark_schema(ITEMS)), "openings"), []
    turns = items.agg(F.sum(F.octet_length("path") / 16 + 1)).first()[0] or 0
    parts = max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(turns / stretch_turns))
    while True:
        rounds.append(peel_stretches(items, parts, not rounds).withColumn("round", F.lit(len(rounds))))
        if parts == 1:
            break
        items = rounds[-1].where("kind = 'item'").select(ITEMS.names)
        turns = items.agg(F.sum(F.octet_length("path") / 16 + 1)).first()[0] or 0
        parts = max(1, min(parts // 2, ceil(turns / stretch_turns)))
    found = reduce(DataFrame.unionByName, rounds)
    nodes = found.where("kind = 'node'")
    # Nodes that only a later round completed: their ids, for children found earlier, and the hashes of their lists of ids.
    late = nodes.where("round > 0")
    passed = found.where("kind = 'item'").select("round", "stretch", F.col("key").alias("parent_key")).join(
        late.select(F.col("key").alias("parent_key"), F.col("low").alias("late_low")), "parent_key")
    lists = found.where("kind = 'ends'").select("key", "low", "ends").repartition("key").sortWithinPartitions("key", "low")
    hashes = lists.mapInArrow(hash_in_parts, "ends_key binary, all_ends string")
    late = late.join(hashes, F.col("key") == F.col("ends_key"), "left").withColumn("ends", F.coalesce("all_ends", F.col("ends").cast("string"))).drop("ends_key", "all_ends")
    nodes = nodes.where("round = 0").withColumn("ends", F.col("ends").cast("string")).unionByName(late)
    placed = nodes.where("parent_key IS NULL").withColumn("late_low", F.lit(None).cast("long")).unionByName(
        nodes.where("parent_key IS NOT NULL").join(passed, ["round", "stretch", "parent_key"]))
    return placed.select(real_id("low").alias("conv_id"), "depth", F.nullif(F.coalesce("parent_low", "late_low"), F.lit(NO_ID)).alias("parent_conv_id"), F.col("members").alias("n_convs"),
                         F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))

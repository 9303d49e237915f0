"""Remove passages that an earlier document already holds, by seed and extend.

Seeds: from each window of ``length`` consecutive words one short run of words is chosen by the smallest hash
(winnowing), so two documents that share a window also share its anchor.  Documents are joined on these anchors.
Extension: around each shared anchor, the windows that chose it are compared in full, one word further left or
right at a time; neighbouring matches merge into maximal repeats of at least ``length`` words.

The join never makes pairs of documents: a block of documents sends each distinct anchor and window once, and
gets back the smallest document id that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmood.llm.blocks import in_blocks, real_id
from matchmood.llm.words import hash_runs, hash_words, lowest_near

#: Words in an anchor.
ANCHOR_WORDS = 4


def anchors_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the anchor that each window of ``length`` words chooses."""
    runs = hash_runs(hashes, min(ANCHOR_WORDS, length))
    return lowest_near(runs, length - min(ANCHOR_WORDS, length) + 1)


def _each(texts: Iterable[list[bytes]], make: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What ``make`` finds in the word hashes of each text, given as words, end to end, and the position of the text it is from."""
    found = [make(hash_words(words)) for words in texts]
    return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([np.empty(0, np.uint64), *found])


def _first_of_each(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the smallest id of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.minimum.reduceat(ids[order], starts) if len(starts) else ids


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 13,
                   *more: Column, keep_spacing: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, repeats (spans of removed words, end exclusive), n_removed and kept_text.

    A word goes if a window of ``length`` words over it also occurs in a document with a smaller id; all windows
    are judged on the texts as given.  kept_text joins the remaining words by one space; with ``keep_spacing``, texts
    that lose nothing stay as they are, white space included.  Null and empty texts have no words.  Rows with the same id don't count as earlier than each other; rows without an id come last.
    ``more`` columns are passed through; they must not be named like the columns above, or block or text.
    """
    blocks = in_blocks(docs, doc_id, text, *more)

    def anchors(table: pa.Table) -> pa.Table:
        of, anchor = _each(map(bytes.split, table["text"].to_pylist()), lambda hashes: anchors_of(hashes, length))
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])][: len(of)]  # neighbours often choose the same
        anchor, ids = anchor[new], table["doc_id"].to_numpy()[of[new]]
        keys, first = _first_of_each(anchor, ids)
        _, last = _first_of_each(anchor, -ids)
        return pa.table({"anchor": keys.view(np.int64), "block": np.full(len(keys), table["block"][0].as_py(), np.int32),
                         "docs": (1 + (first != -last)).astype(np.int8)})

    held = blocks.groupBy("block").applyInArrow(anchors, "anchor long, block int, docs tinyint")
    in_docs = F.sum("docs").over(Window.partitionBy("anchor"))  # a window's rows are at most the number of blocks
    shared = held.withColumn("in_docs", in_docs).where("in_docs > 1").select("block", "anchor")

    def windows(table: pa.Table, wanted: pa.Table) -> pa.Table:
        keys = ids = np.empty(0, np.int64)
        if len(table) and len(wanted):
            shared_here = np.sort(wanted["anchor"].to_numpy().view(np.uint64))

            def near(hashes: np.ndarray) -> np.ndarray:
                anchor = anchors_of(hashes, length)
                new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)])
                at = np.searchsorted(shared_here, anchor[new]).clip(max=len(shared_here) - 1)
                hit = np.repeat(shared_here[at] == anchor[new], np.diff(np.r_[new, len(anchor)]))
                return hash_runs(hashes, length, seed=1)[hit] if hit.any() else hit[:0].astype(np.uint64)

            of, window = _each(map(bytes.split, table["text"].to_pylist()), near)
            keys, ids = _first_of_each(window, table["doc_id"].to_numpy()[of])
        return pa.table({"window": keys.view(np.int64), "block": np.full(len(keys), table["block"][0].as_py() if len(table) else 0, np.int32), "first": ids})

    by_block = blocks.groupBy("block")
    starts = by_block.cogroup(shared.groupBy("block")).applyInArrow(windows, "window long, block int, first long")
    earliest = F.min("first").over(Window.partitionBy("window"))
    earlier = starts.withColumn("earliest", earliest).where("earliest < first").select("block", "window", "earliest")

    kept = {f.name: f.dataType for f in blocks.schema if f.name not in ("block", "doc_id", "text")}

    def cut(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        given, counts = table["text"].to_pylist(), []

        def counted(text: bytes) -> list[bytes]:
            words = text.split()
            counts.append(len(words))
            return words

        # One text's words at a time; those that lose some are split again.
        of, window = _each(map(counted, given), lambda hashes: hash_runs(hashes, length, seed=1))
        ids = table["doc_id"].to_numpy()
        covered = np.zeros(len(of), bool)
        if len(of):
            keys, first = _first_of_each(np.concatenate([window, elsewhere["window"].to_numpy().view(np.uint64)]),
                                         np.concatenate([ids[of], elsewhere["earliest"].to_numpy()]))
            covered = first[np.searchsorted(keys, window)] < ids[of]
        ends = np.searchsorted(of, np.arange(len(given)), "right")
        starts = np.searchsorted(of, np.arange(len(given)))
        texts, spans, removed = [], [], []
        for text, start, end in zip(given, starts, ends):
            hit = np.flatnonzero(covered[start:end])
            if not len(hit):
                texts.append((text if keep_spacing else b" ".join(text.split())).decode())
                spans.append([])
                removed.append(0)
                continue
            breaks = np.flatnonzero(np.diff(hit) > length)
            begin, stop = hit[np.r_[0, breaks + 1]], hit[np.r_[breaks, len(hit) - 1]] + length
            own, rest, at = text.split(), [], 0
            for a, b in zip(begin.tolist(), stop.tolist()):
                rest += own[at:a]
                at = b
            texts.append(b" ".join(rest + own[at:]).decode())
            spans.append([{"start": a, "end": b} for a, b in zip(begin.tolist(), stop.tolist())])
            removed.append(int((stop - begin).sum()))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "repeats": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                         "kept_text": pa.array(texts, pa.string())} | {name: table[name] for name in kept})

    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"
    schema += "".join(f", `{name}` {kind.simpleString()}" for name, kind in kept.items())
    done = by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)
    return done.select(real_id(), *[c for c in done.columns if c != "doc_id"])

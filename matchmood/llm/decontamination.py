"""Find passages of benchmark items in training documents by spaced-seed hashing.

A seed is a fixed mask over consecutive words that hashes some positions and ignores the others, so a passage is still
found when words at ignored positions were replaced.  Every position of a document is hashed under each mask and joined
with the hashes of the benchmark.  A hit only says where to look: documents with hits are read once more, the words
around are compared one by one, and the document holds the item's passage if enough words of a stretch are equal.  The
masks are chosen so that every stretch of 13 words of which 10 agree gets a hit, wherever the other three are.

All of it is built-in functions.  Positions take only the words under the masks along.  Benchmark hashes are broadcast
when their number is below a stated bound; beyond it they are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmood.llm.components import saved

#: Word positions that each mask hashes.
MASKS = ((0, 1, 2, 4), (0, 1, 4, 6))
#: Benchmark hashes that may be broadcast: about 60 bytes each.
BROADCAST_HASHES = 1_000_000
#: Items are compared in parts of so many words, and as many around them as a passage can reach.
PART_WORDS = 64


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words; white space separates words."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def word_at(words: str, at: Column) -> Column:
    """The word at a position, null before and after the text."""
    return F.when(at >= 0, F.get(words, at))


def seeds(texts: DataFrame, key: str, position: str) -> DataFrame:
    """One row per text, position and mask that fits there: the hash of the words under the mask."""
    used = sorted(set().union(*MASKS))  # each position takes only these words along
    shifted = F.arrays_zip(*[F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in used])
    hashes = [F.when(F.col(f"near.w{max(mask)}").isNotNull(), F.xxhash64(F.lit(m), *[f"near.w{k}" for k in mask])) for m, mask in enumerate(MASKS)]
    rows = texts.select(key, F.posexplode(shifted).alias(position, "near"))
    return rows.select(key, position, F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def agreeing_stretches(places: Column, window: int, matches: int) -> Column:
    """Of distinct positions in order, those in any ``window`` consecutive ones that hold at least ``matches`` of them."""
    runs = F.transform(places, lambda place, i: F.struct(place.alias("first"), F.get(places, i + matches - 1).alias("last")))
    close = F.filter(runs, lambda run: run["last"] - run["first"] < window)
    return F.filter(places, lambda place: F.exists(close, lambda run: place.between(run["first"], run["last"])))


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text", window: int = 13, similarity: float = 0.75) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of: doc_id, item_id, first_word and last_word (the
    outermost equal words of such passages in the document, counted from 0) and words (how many are equal, in the best
    alignment).

    A passage counts if ``similarity`` of ``window`` consecutive words agree in place.  Null, empty and very short texts
    hold nothing.  Rows that repeat an id are reported together; an id that is missing is reported as null.
    """
    matches, reach = round(window * similarity), max(window - 1, *map(max, MASKS))
    keyed = lambda table, key, name, content: table.select(F.col(key).alias(name), F.xxhash64(key, content).alias(f"{name}_row"), F.col(content).alias("text"))
    hashed = lambda table: table.withColumn("words", word_hashes(F.col("text"))).drop("text")
    items, given = hashed(keyed(benchmark, item_id, "item_id", item_text)).distinct(), keyed(docs, doc_id, "doc_id", text)
    known = seeds(items, "item_id_row", "item_at")
    if known.count() <= BROADCAST_HASHES:
        known = F.broadcast(known)
    shift, part = F.col("doc_at") - F.col("item_at"), F.floor(F.col("item_at") / PART_WORDS).cast("int")
    hits = seeds(hashed(given), "doc_id_row", "doc_at").join(known, "seed")
    hits = saved(hits.select("doc_id_row", "item_id_row", shift.alias("shift"), part.alias("part")).distinct(), "seed-hits")

    places = F.sequence(F.col("part") * PART_WORDS - reach, (F.col("part") + 1) * PART_WORDS - 1 + reach)
    found_in = hashed(given.join(hits.select("doc_id_row").distinct(), "doc_id_row", "left_semi"))
    near = found_in.join(hits, "doc_id_row").select("doc_id", "item_id_row", "shift", places.alias("places"), F.transform(places, lambda at: word_at("words", at + F.col("shift"))).alias("near"))
    equal = F.filter("places", lambda at: word_at("words", at) == F.get("near", at - F.get("places", F.lit(0))))
    compared = near.join(items, "item_id_row").select("doc_id", "item_id", "shift", equal.alias("equal")).where(F.size("equal") >= matches)
    passages = compared.withColumn("equal", agreeing_stretches(F.col("equal"), window, matches)).where(F.size("equal") > 0)
    aligned = passages.groupBy("doc_id", "item_id", "shift").agg(F.array_distinct(F.flatten(F.collect_set("equal"))).alias("equal"))
    return aligned.groupBy("doc_id", "item_id").agg(F.min(F.col("shift") + F.array_min("equal")).alias("first_word"),
                                                    F.max(F.col("shift") + F.array_max("equal")).alias("last_word"),
                                                    F.max(F.size("equal")).alias("words"))

"""Phrases whose words stand together more often than their parts would suggest, counted by quotient filters.

Words get numbers, and so do frequent pairs of words.  A phrase of two, three or four words is then two numbers: word
and word, pair and word, or pair and pair.  The two are packed into one and permuted invertibly, which spreads phrases
evenly over shards however common some of them are.  A counting quotient filter stores the permuted numbers of a chunk of
text without loss: the leading bits only as the length of each run, the remaining bits in full, and mostly one byte for the
count.  Each shard merges the filters of all chunks and adds up exact counts.

A phrase is never more frequent than its parts, so chunks count pairs of frequent words only, and longer phrases of frequent
pairs only.  Texts are cut into chunks of a bounded size; a chunk sends each word or phrase once, with its count, and gets the
numbers of the frequent ones back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.components import saved
from matchmood.llm.tables import ranges, spark_schema
from matchmood.llm.words import mix
from matchmood.operators.rankings import top_k_per_group

#: Bytes of text in a chunk, and bytes of text for which there is one shard.
CHUNK_BYTES, SHARD_BYTES = 8_000_000, 24_000_000
#: Lower-cases A-Z and makes one of all signs that end a piece of text.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
#: Stands for texts without a language.
NO_LANGUAGE = "und"


def tokens_of(text: bytes) -> list[bytes]:
    """Words, and a full stop for each end of a piece."""
    return text.translate(SIGNS).replace(b".", b" . ").split()


def permute(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Spread pairs of numbers of ``bits`` bits evenly over all such pairs, by a Feistel network."""
    mask, bits = np.uint64((1 << bits) - 1), np.uint64(bits)
    left, right = pairs >> bits, pairs & mask
    for k in range(1, 5):
        left, right = right, left ^ (mix(right + np.uint64(k << 40)) >> np.uint64(7) & mask)
    return left << bits | right


def restore(values: np.ndarray, bits: int) -> np.ndarray:
    """The pairs that ``permute`` made the values of."""
    mask, bits = np.uint64((1 << bits) - 1), np.uint64(bits)
    left, right = values >> bits, values & mask
    for k in range(4, 0, -1):
        left, right = right ^ (mix(left + np.uint64(k << 40)) >> np.uint64(7) & mask), left
    return left << bits | right


def to_filter(values: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A counting quotient filter of distinct values of ``bits`` bits in ascending order."""
    quotient = min(bits, max(0, len(values).bit_length() - 1))
    rest = bits - quotient
    runs = np.bincount((values >> np.uint64(rest)).astype(np.int64), minlength=1 << quotient)
    remainders = (values & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    parts = [np.array([len(values), quotient], "<u4")]
    for numbers in (runs, counts):  # a byte each; what needs more follows in full
        parts += [np.minimum(numbers, 255).astype(np.uint8), numbers[numbers >= 255].astype("<u8")]
    return b"".join(part.tobytes() for part in (*parts, remainders))


def from_filter(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of a filter and their counts."""
    n, quotient = np.frombuffer(data, "<u4", 2).tolist()
    rest, at, found = bits - quotient, 8, []
    for size in (1 << quotient, n):
        numbers = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
        large = np.flatnonzero(numbers == 255)
        numbers[large] = np.frombuffer(data, "<u8", len(large), at + size)
        at += size + 8 * len(large)
        found.append(numbers)
    runs, counts = found
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, : -(-rest // 8)] = np.frombuffer(data, np.uint8, offset=at).reshape(n, -1)
    return np.repeat(np.arange(1 << quotient, dtype=np.uint64), runs) << np.uint64(rest) | remainders.view("<u8").ravel(), counts


class Numbers(dict):
    """Numbers keys as they come."""

    def __init__(self, numbers: Iterator[int], **known: int):
        super().__init__(known)
        self.numbers = numbers

    def __missing__(self, key: bytes) -> int:
        value = self[key] = next(self.numbers)
        return value


def rows(schema: pa.Schema, found: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(found, schema)


TOKENS = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary()),
                    ("counts", pa.binary()), ("tokens", pa.binary())])
FILTERS = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("filter", pa.binary()), ("tokens", pa.binary())])
#: Answers to chunks (which of their numbers or values are frequent, and their new numbers) and, without a chunk, totals.
WORDS = pa.schema([("chunk", pa.int64()), ("known", pa.binary()), ("numbers", pa.binary()), ("lang", pa.string()), ("phrase", pa.string()), ("number", pa.int64()), ("n", pa.int64())])
PHRASES = pa.schema([("chunk", pa.int64()), ("known", pa.binary()), ("numbers", pa.binary()), ("x", pa.int64()), ("y", pa.int64()), ("number", pa.int64()), ("n", pa.int64())])


def split_words(docs: DataFrame, shards: int) -> DataFrame:
    """Chunks of texts as numbers of their words, and the words of each chunk with their numbers and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0

        def fresh() -> tuple[defaultdict, list]:
            numbers = count(1)
            return defaultdict(lambda: Numbers(numbers)), []

        words, held = fresh()

        def made() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(held)
            counts = np.bincount(tokens)
            yield from rows(TOKENS, [{"chunk": chunk, "tokens": tokens.tobytes()}]).to_batches()
            for lang, known in words.items():
                spelled, numbers = list(known), np.fromiter(known.values(), np.uint32, len(known))
                shard = np.fromiter(map(xxhash.xxh64_intdigest, spelled), np.uint64, len(spelled)) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                found = []
                for k, start, end in ranges(shard[order]):
                    at = order[start:end]
                    found.append({"chunk": chunk, "shard": k, "lang": lang, "words": b" ".join([spelled[i] for i in at.tolist()]),
                                  "numbers": numbers[at].tobytes(), "counts": counts[numbers[at]].tobytes()})
                yield from rows(TOKENS, found).to_batches()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py().encode()
                known = words[lang]
                found = [0 if word == b"." else known[word] for word in tokens_of(text)]
                held.append(np.array([*found, 0], np.uint32))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield from made()
                    words, held = fresh()
                    chunk, size = chunk + 1, 0
        if held:
            yield from made()

    return docs.mapInArrow(run, spark_schema(TOKENS))


def count_words(chunks: DataFrame, shards: int, least: int) -> DataFrame:
    """Number the words of each language that occur at least ``least`` times; totals without a phrase are those of all words."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        words, numbers = {}, count()
        sent = table.to_pylist()
        for row in sent:
            known = words.setdefault(row["lang"], Numbers(numbers))
            row["at"] = np.fromiter(map(known.__getitem__, row.pop("words").split(b" ")), np.int64)
        total = np.zeros(next(numbers), np.int64)
        for row in sent:
            total[row["at"]] += np.frombuffer(row["counts"], np.int64)
        new = np.where(total >= least, np.cumsum(total >= least), 0) * shards - (shards - 1 - key[0].as_py())  # 1 and up; rare words get less
        found = []
        for lang, known in words.items():
            at = np.fromiter(known.values(), np.int64, len(known))
            found.append({"lang": lang, "n": int(total[at].sum())})
            found += [{"lang": lang, "phrase": word.decode(), "number": int(new[k]), "n": int(total[k])} for word, k in known.items() if total[k] >= least]
        for row in sent:
            often = total[row["at"]] >= least
            found.append({"chunk": row["chunk"], "known": np.frombuffer(row["numbers"], np.uint32)[often].tobytes(), "numbers": new[row["at"][often]].tobytes()})
        return rows(WORDS, found)

    return chunks.where("shard IS NOT NULL").select("chunk", "shard", "lang", "words", "numbers", "counts").groupBy("shard").applyInArrow(merge, spark_schema(WORDS))


def send(chunk: int, pairs: np.ndarray, bits: int, shard_bits: int) -> list[dict]:
    """Filters of all pairs of numbers, one for each shard."""
    values, counts = np.unique(permute(pairs, bits), return_counts=True)
    inner = 2 * bits - shard_bits
    return [{"chunk": chunk, "shard": shard, "filter": to_filter(values[a:b] & np.uint64((1 << inner) - 1), counts[a:b], inner)}
            for shard, a, b in ranges(values >> np.uint64(inner))]


def count_phrases(filters: DataFrame, bits: int, shard_bits: int, least: int, after: int) -> DataFrame:
    """Merge the filters of each shard; phrases that occur at least ``least`` times get numbers above ``after``."""
    inner = 2 * bits - shard_bits

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        shard, chunks = key[0].as_py(), table["chunk"].to_pylist()
        held = [from_filter(x.as_py(), inner) for x in table["filter"]]
        values, counts = np.concatenate([v for v, _ in held]), np.concatenate([c for _, c in held])
        order = np.argsort(values, kind="stable")  # merges the filters, which are in order
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        total = np.add.reduceat(counts, starts)
        often = values[starts][total >= least]
        numbers = after + 1 + shard + np.arange(len(often), dtype=np.int64) * (1 << shard_bits)
        full = lambda v: v | np.uint64(shard << inner)
        pairs = restore(full(often), bits)
        totals = pa.table({"chunk": pa.nulls(len(often), pa.int64()), "known": pa.nulls(len(often), pa.binary()), "numbers": pa.nulls(len(often), pa.binary()),
                           "x": (pairs >> np.uint64(bits)).astype(np.int64), "y": (pairs & np.uint64((1 << bits) - 1)).astype(np.int64),
                           "number": numbers, "n": total[total >= least]}, PHRASES)
        answers = []
        for chunk, (own, _) in zip(chunks, held):
            if len(often):
                at = np.minimum(np.searchsorted(often, own), len(often) - 1)
                hit = often[at] == own
                answers.append({"chunk": chunk, "known": full(own[hit]).tobytes(), "numbers": numbers[at[hit]].tobytes()})
        return pa.concat_tables([totals, rows(PHRASES, answers)])

    return filters.groupBy("shard").applyInArrow(merge, spark_schema(PHRASES))


def answered(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """What is known of a chunk, in ascending order, and its numbers."""
    known = np.frombuffer(b"".join(table["known"].to_pylist()), kind)
    order = np.argsort(known)
    return known[order], np.frombuffer(b"".join(table["numbers"].to_pylist()), np.int64)[order]


def frequent_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur at least ``least`` times (lang, phrase, words, n), and the number of words
    of each language (lang, n)."""
    given = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = (ceil(size / SHARD_BYTES)).bit_length()
    chunks = saved(split_words(given, 1 << shard_bits), "chunks")
    words = saved(count_words(chunks, 1 << shard_bits, least), "chunk-words")
    last_word = words.agg(F.max("number")).first()[0] or 0
    bits = max(last_word.bit_length(), (shard_bits + 1) // 2)

    def pair_up(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        known, numbers = answered(answers, np.uint32)
        found = []
        for tokens in chunk["tokens"].to_pylist():
            tokens = np.frombuffer(tokens, np.uint32)
            number = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
            number[known] = numbers
            tokens = number[tokens]
            both = (tokens[:-1] > 0) & (tokens[1:] > 0)
            found += [{"chunk": key[0].as_py(), "tokens": tokens.astype(np.uint32).tobytes()},
                      *send(key[0].as_py(), (tokens[:-1] << np.uint64(bits) | tokens[1:])[both], bits, shard_bits)]
        return rows(FILTERS, found)

    texts = chunks.where("tokens IS NOT NULL").select("chunk", "tokens").groupBy("chunk")
    replies = lambda found: found.where("chunk IS NOT NULL").select("chunk", "known", "numbers").groupBy("chunk")
    chunks = saved(texts.cogroup(replies(words)).applyInArrow(pair_up, spark_schema(FILTERS)), "chunk-pairs")
    pairs = saved(count_phrases(chunks.where("shard IS NOT NULL").drop("tokens"), bits, shard_bits, least, last_word), "pairs")
    last = pairs.agg(F.max("number")).first()[0] or last_word
    if last >= 1 << 31:
        raise ValueError("more than 2 ** 31 frequent words and pairs")
    wide = max(last.bit_length(), bits)

    def lengthen(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        known, numbers = answered(answers, np.uint64)
        found = []
        for tokens in chunk["tokens"].to_pylist() if len(known) else []:
            tokens = np.frombuffer(tokens, np.uint32).astype(np.uint64)
            both = np.flatnonzero((tokens[:-1] > 0) & (tokens[1:] > 0))
            values = permute(tokens[both] << np.uint64(bits) | tokens[both + 1], bits)
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            pair = np.zeros(len(tokens) + 2, np.uint64)  # the number of the pair that begins at each token
            pair[both] = np.where(known[at] == values, numbers[at], 0)
            three = np.flatnonzero((pair[:-1] > 0) & (pair[1:] > 0))
            four = three[pair[np.minimum(three + 2, len(pair) - 1)] > 0]
            longer = np.concatenate([pair[three] << np.uint64(wide) | tokens[three + 2], pair[four] << np.uint64(wide) | pair[four + 2]])
            found += send(key[0].as_py(), longer, wide, shard_bits)
        return rows(FILTERS, found)

    texts = chunks.where("tokens IS NOT NULL").select("chunk", "tokens").groupBy("chunk")
    filters = texts.cogroup(replies(pairs)).applyInArrow(lengthen, spark_schema(FILTERS)).drop("tokens")
    longer = count_phrases(filters, wide, shard_bits, least, last).where("chunk IS NULL").select("x", "y", "n")

    def spell(parts: DataFrame, known: DataFrame) -> DataFrame:
        first, second = (known.select(F.col("number").alias(c), F.col("lang").alias(f"{c}_lang"), F.col("phrase").alias(f"{c}_phrase"), F.col("words").alias(f"{c}_words")) for c in "xy")
        both = parts.join(first, "x").join(second, "y")
        return both.withColumns({"lang": F.col("x_lang"), "phrase": F.concat_ws(" ", "x_phrase", "y_phrase"), "words": F.col("x_words") + F.col("y_words")})

    columns = ["lang", "phrase", "words", "n"]
    single = words.where("phrase IS NOT NULL").select("number", "lang", "phrase", F.lit(1).alias("words"), "n")
    double = saved(spell(pairs.where("chunk IS NULL").select("x", "y", "number", "n"), single).select("number", *columns), "spelled-pairs")
    known = single.unionByName(double)
    return (saved(known.select(columns).unionByName(spell(longer, known).select(columns)), "phrases"),
            words.where("chunk IS NULL AND phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its occurrences), l and r (those of its parts), n (words of
    the language) and score, 2,000,000 a / (l + r) rounded down.

    Phrases have two to four words, stand within a piece of text and occur at least ``least`` times.  They are cut in two where
    the score is lowest.  A phrase is left out if ``covered`` percent or more of its occurrences could be those of one longer
    phrase around it.  Null and empty texts hold no words; repeated rows count each; texts without a language form their own.
    """
    phrases, totals = frequent_phrases(docs, least, lang, text)
    longer = phrases.where("words > 1").withColumn("word", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("word", start, length), " ")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "word", "words")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for name, count_name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count_name)), ["lang", name])
    scored = cuts.withColumn("score", F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 DIV (CAST(l AS DECIMAL(19, 0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> array_join(slice(word, s, m), ' '))))")
    around = longer.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered))
    found = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, ["phrase"])
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Mix the documents of several sources in stated proportions, by pivotal dependent rounding.

A source that is to give 1.3 times its words gives each document once, and once more with a chance of 0.3.  Chances aren't
rounded one by one: two documents meet, and one hands a part of its chance to the other, at random in which direction, so that
one of them becomes certain and the expected number of words stays exactly the same.  The other one meets the next document.
So a source gives the number of words that it should, and each document keeps its own chance.

Documents meet within groups, which work independently.  Each group leaves at most one open document a source; those meet again
in fewer groups, level by level, until one is left, which gives a part of its words.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmood.llm.components import saved
from matchmood.llm.words import mix as mix_bits

#: Documents in a group, on average, and groups whose open documents meet in one group of the next level.
GROUP_DOCUMENTS, FAN_IN = 50_000, 64
#: How often a document may be repeated.
MOST_COPIES = 3
#: A chance this near to 0 or 1 is one.
ROUNDING = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Share all words among the sources by weight; none gets more than ``most`` times its own.

    ``sizes`` has one row per source: source, source_size and weight.  What a source can't take is shared again by weight.
    With sources ordered by how soon they are full, the share per weight is the largest that any of them sees.
    """
    most_of = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(most_of / F.col("weight"), "source")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most_of).over(before), F.lit(0.0))
    share = sizes.withColumn("share", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return share.withColumn("target", F.least(most_of, F.max("share").over(every) * F.col("weight"))).drop("share", "weight")


def round_chances(sizes: np.ndarray, chances: np.ndarray, luck: np.ndarray) -> int | None:
    """Round chances to 0 or 1 in place; returns the place of the one that stays open, if any.

    The sum of sizes times chances stays as it is.  ``luck`` holds a random number from 0 to 1 for each document.
    """
    first = None
    for at in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        if first is None:
            first = at
            continue
        a, b, own, other = chances[first], chances[at], sizes[first], sizes[at]
        words = own * a + other * b
        up, down = min(1 - a, other * b / own), min(a, other * (1 - b) / own)  # how far the first one's chance can move
        if luck[at] * (up + down) < down:
            a, b = (1.0, (words - own) / other) if words >= own else (words / own, 0.0)
        else:
            a, b = (0.0, words / other) if words <= other else ((words - other) / own, 1.0)
        a, b = (round(x) if min(x, 1 - x) < ROUNDING else x for x in (a, b))
        chances[first], chances[at] = a, b
        first = first if 0 < a < 1 else at if 0 < b < 1 else None
    return first


def settle(table: pa.Table) -> pa.Table:
    """Let the documents of each source in a group meet; those that stay open are marked."""
    source, draw = table["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(), table["draw"].to_numpy()
    sizes, chances, left = table["size"].to_numpy().astype(float), table["chance"].to_numpy().copy(), np.zeros(len(table), bool)
    luck = mix_bits(draw.astype(np.uint64)) / 2.0**64
    order = np.lexsort((draw, source))
    for at in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
        own = chances[at]
        first = round_chances(sizes[at], own, luck[at])
        chances[at] = own
        if first is not None:
            left[at[first]] = True
    for name, values in (("chance", chances), ("open", left)):
        table = table.set_column(table.column_names.index(name), name, pa.array(values))
    return table


def mix(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", most: int = MOST_COPIES) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size (its words), source_size, target (words that its source
    should give), copies and taken (the words it gives, repeats counted).

    ``weights`` has one row per source: source and weight, above 0; null is a source too.  A source without a weight gives
    nothing.  Null and empty texts have no words.  Repeated rows are documents of their own.  The choice depends on ids,
    sources and sizes alone, so it is the same in every run.
    """
    sized = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                              F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    weighed = totals.join(weights.select(F.col("source").alias("weight_of"), "weight"), same("weight_of")).drop("weight_of")
    targets = saved(totals.join(source_targets(weighed, most).select(F.col("source").alias("target_of"), "target"), same("target_of"), "left")
                    .select(F.col("source").alias("target_of"), "source_size", F.coalesce("target", F.lit(0.0)).alias("target")), "source-targets")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = max(1, ceil(sized.count() / GROUP_DOCUMENTS))
    draw = F.xxhash64("doc_id", "source", "size")
    level = sized.join(targets, same("target_of")).drop("target_of").withColumns({"whole": F.floor(copies), "chance": copies - F.floor(copies), "draw": draw,
                                                                                 "group": F.pmod(draw, F.lit(groups)), "open": F.lit(True)})
    done = []
    while True:
        met = saved(level.groupBy("group").applyInArrow(settle, level.schema), "met")
        done.append(met if groups == 1 else met.where("NOT open"))
        if groups == 1:
            break
        groups = ceil(groups / FAN_IN)
        level = met.where("open").withColumn("group", F.col("group") % groups)
    found = reduce(DataFrame.unionByName, done)
    return found.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).alias("copies"),
                        (F.col("whole") * F.col("size") + F.round(F.col("chance") * F.col("size"))).cast("long").alias("taken"))

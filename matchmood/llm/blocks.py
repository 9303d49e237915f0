"""Documents dealt into blocks of a bounded number of bytes.

Operators that compare every document with the whole corpus work block by block: a block sends each distinct
item that it holds once, however often its documents repeat it, and gets the corpus-wide answer back once.
So a phrase that a third of all documents share costs one row a block, not one a document.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, on average.
BLOCK_BYTES = 8_000_000
#: Stands for a missing document id; such documents come after all others.
NO_ID = 2**63 - 1


def in_blocks(docs: DataFrame, doc_id: str, text: str, *more: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns block, doc_id and text (UTF-8 bytes; empty if null), and ``more``."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    return docs.select(F.pmod(F.xxhash64(key), F.lit(max(1, ceil(total / block_bytes)))).cast("int").alias("block"),
                       key.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), *more)


def real_id(name: str = "doc_id") -> Column:
    """The document id, null again where it was missing."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)

"""Text column expressions: cleaning, tokenising and character hashing.

All functions take and return ``Column`` objects and run inside the JVM, so
they keep batch and streaming plans free of Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes.  ``\s`` in Java is exactly space, tab, newline,
# vertical tab, form feed and carriage return.
WS_RUN = r"\s+"
NOT_LETTER_OR_WS = r"[^A-Za-z\s]"
# Characters kept at the edges of a keyword token: letters, digits, '_', '#', '@'.
KEEP = r"\p{L}\p{Nd}_#@"
# One whitespace-separated piece, trimmed to its first and last kept character:
# the piece starts after whitespace (or at the start), leading other
# characters are skipped, and the group runs greedily to the piece's last
# kept character.  Pieces without a kept character give no token.
TRIMMED_PIECE = rf"(?<!\S)[^\s{KEEP}]*([{KEEP}](?:\S*[{KEEP}])?)"
SENTENCE_BREAK = r"[.!?]+"


def utf16_buckets(text: Column, num_buckets: int = 900) -> Column:
    """Bucket of every UTF-16 code unit of ``text``: unit value mod ``num_buckets``.

    A character above U+FFFF contributes its two surrogate units; the second
    ones stand at the end.  Null text gives an empty array.
    """
    chars = F.when(F.length(text) > 0, F.split(text, "")).otherwise(F.array().cast("array<string>"))
    codes = F.transform(chars, F.ascii)
    first = F.transform(codes, lambda c: F.when(c > 0xFFFF, F.shiftright(c - 0x10000, 10) + 0xD800).otherwise(c) % num_buckets)
    second = F.transform(F.filter(codes, lambda c: c > 0xFFFF), lambda c: (c.bitwiseAND(0x3FF) + 0xDC00) % num_buckets)
    return F.concat(first, second)


def clean_letters(text: Column) -> Column:
    """Keep only ASCII letters and whitespace; case and whitespace runs stay."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), NOT_LETTER_OR_WS, "")


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace, in order (null text gives an empty array)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WS_RUN), lambda t: t != F.lit(""))


def space_tokens(text: Column) -> Column:
    """Split on the single space character only, as the support rule does."""
    return F.split(F.coalesce(text, F.lit("")), " ")


def match_tokens(text: Column) -> Column:
    """Normalised tokens for keyword, hashtag and corrected alias matching.

    Whitespace-separated pieces, stripped at both ends of characters other than
    letters, digits, '_', '#' and '@', lower-cased; empty pieces dropped.  One
    regular-expression pass over the text finds every trimmed piece.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TRIMMED_PIECE), 1)
    return F.transform(pieces, lambda t: F.lower(t))


def hashtags(tokens: Column) -> Column:
    """Hashtags among normalised tokens: '#' followed by at least one character."""
    return F.filter(tokens, lambda t: t.startswith("#") & (F.length(t) >= 2))


def sentence_tokens(text: Column, split_first: bool = False) -> Column:
    """Sentences of a post as ``array<array<string>>`` of tokens.

    By default the text is cleaned first, which deletes the sentence
    punctuation, so a post with any token is one sentence.  With
    ``split_first`` the raw text is broken at runs of '.', '!' or '?' and each
    piece is cleaned on its own; pieces without tokens are dropped.
    """
    if not split_first:
        toks = whitespace_tokens(clean_letters(text))
        return F.when(F.size(toks) > 0, F.array(toks)).otherwise(
            F.array().cast("array<array<string>>"))
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)
    sentences = F.transform(pieces, lambda p: whitespace_tokens(clean_letters(p)))
    return F.filter(sentences, lambda s: F.size(s) > 0)

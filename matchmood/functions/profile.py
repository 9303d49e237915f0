"""Per-post display columns: retweet flag, client, language, ratio, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N.A."

# Client categories: case-sensitive substrings of the raw client string, tested
# in this order; the first hit wins.  The seventh spells iOS with a Greek
# capital omicron (U+039F), as the original scorer did.
CLIENT_TESTS = [
    ("Instagram", "Instagram"),
    ("Web", "Web"),
    ("iPad", "iPad"),
    ("iPhone", "iPhone"),
    ("Android", "Android"),
    ("Windows Phone", "WindowsPhone"),
    ("iΟS", "iΟS"),
]

# Profile language names by exact code, as the original scorer listed them
# (including its spelling "Telegu" and the pseudo-language "Web").
LANGUAGE_NAMES = {
    "en": "English", "hi": "Hindi", "ar": "Arabic", "bn": "Bengali",
    "es": "Spanish", "fr": "French", "Web": "Web", "it": "Italian",
    "ja": "Japanese", "ml": "Malayalam", "mr": "Marathi", "ms": "Malay",
    "ta": "Tamil", "te": "Telegu", "ur": "Urdu", "zh": "Chinese",
}

# Corrected table: primary subtags only, Telugu spelled right, no "Web".
LANGUAGE_NAMES_CORRECTED = {
    code: ("Telugu" if code == "te" else name)
    for code, name in LANGUAGE_NAMES.items() if code != "Web"
}

ISO_MILLIS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def retweet_flag(text: Column, corrected: bool = False) -> Column:
    """'Yes' when the raw text starts with 'RT' ('RT @' when corrected), else 'No'."""
    prefix = "RT @" if corrected else "RT"
    return F.when(text.startswith(prefix), F.lit("Yes")).otherwise(F.lit("No"))


def client_category(source: Column, corrected: bool = False) -> Column:
    """Client category by ordered case-sensitive substring tests; default 'Others'."""
    out = F.lit("Others")
    tests = list(CLIENT_TESTS)
    if corrected:
        tests[-1] = None
    for i in range(len(tests) - 1, -1, -1):
        if tests[i] is None:
            hit = source.contains("iOS") | source.contains("iΟS")
            out = F.when(hit, F.lit("iOS")).otherwise(out)
        else:
            needle, name = tests[i]
            out = F.when(source.contains(needle), F.lit(name)).otherwise(out)
    return F.when(source.isNull(), F.lit("Others")).otherwise(out)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for code, name in mapping.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit("Others"))


def language_name(lang: Column, corrected: bool = False) -> Column:
    """Profile language name; exact lookup, or primary subtag when corrected."""
    if not corrected:
        return _lookup(LANGUAGE_NAMES, lang)
    code = F.lower(F.split(F.trim(lang), "[-_]").getItem(0))
    return _lookup(LANGUAGE_NAMES_CORRECTED, code)


def follower_ratio(followers: Column, friends: Column, corrected: bool = False) -> Column:
    """followers / friends in 32-bit float.

    Both counts are first rounded to float, as the original did; the quotient
    of two floats computed in double and rounded once to float equals the float
    quotient.  Zero friends gives +/-Infinity or NaN, or null when corrected.
    """
    fo = followers.cast("float").cast("double")
    fr = friends.cast("float").cast("double")
    ratio = F.try_divide(fo, fr).cast("float")
    if corrected:
        return F.when(fr == 0, F.lit(None).cast("float")).otherwise(ratio)
    zero = (F.when(fo > 0, F.lit(float("inf")))
            .when(fo < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan")))).cast("float")
    return F.when(fo.isNull() | fr.isNull(), F.lit(None).cast("float")) \
        .when(fr == 0, zero).otherwise(ratio)


def created_at_text(ts: Column) -> Column:
    """ISO 8601 with milliseconds and a numeric offset, in the session time zone."""
    return F.date_format(ts, ISO_MILLIS_OFFSET)


def text_default(value: Column) -> Column:
    """Null becomes 'N.A.'; an empty string stays empty."""
    return F.coalesce(value, F.lit(NOT_AVAILABLE))


def finite_or_null(value: Column) -> Column:
    """Infinity and NaN become null (for JSON documents)."""
    return F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(None)) \
        .otherwise(value)

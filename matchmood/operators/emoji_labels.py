"""Training texts labelled by the emoji that their authors chose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.functions.profile import retweet_flag
from matchmood.operators.scoring import with_polarity
from matchmood.sources.reference import Lexicon

#: Smiling face with heart eyes, heart, clapping hands, raised hands; angry face, broken heart.
POSITIVE_EMOJI, NEGATIVE_EMOJI = r"\x{1F60D}\x{2764}\x{1F44F}\x{1F64C}", r"\x{1F621}\x{1F494}"


def label_by_emoji(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """id, label (0 negative, 1 neutral, 2 positive) and text of the posts whose emoji tell their mood.

    Posts without such emoji are neutral if the word lists say so too.  The texts lose those emoji, since a model would
    otherwise learn nothing else, and their line breaks, since corpus files hold one text a line.
    """
    own = with_polarity(posts.where(F.col("text").isNotNull() & (retweet_flag(F.col("text"), corrected=True) == "No")), lexicon)
    glad, angry = F.col("text").rlike(f"[{POSITIVE_EMOJI}]"), F.col("text").rlike(f"[{NEGATIVE_EMOJI}]")
    label = F.when(glad & ~angry, 2).when(angry & ~glad, 0).when(~glad & ~angry & (F.col("neutral") == 1), 1)
    plain = F.regexp_replace(F.regexp_replace("text", rf"[{POSITIVE_EMOJI}{NEGATIVE_EMOJI}]\x{{FE0F}}?", ""), r"[\r\n]+", " ")
    return own.select("id", label.cast("int").alias("label"), plain.alias("text")).where(F.col("label").isNotNull() & F.col("text").rlike(r"[^ \t]"))

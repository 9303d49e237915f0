"""Sentiment label arithmetic shared by the scorers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-point ensemble names, indexed by Naive Bayes class + sentence class (0..4).
ENSEMBLE_NAMES = ["ExtremeNegative", "MildlyNegative", "Neutral", "MildlyPositive", "ExtremePositive"]
POSITIVE_LABELS = ["MildlyPositive", "ExtremePositive"]
NEGATIVE_LABELS = ["MildlyNegative", "ExtremeNegative"]


def fold_five_to_three(score: Column) -> Column:
    """0-1 -> 0, 3-4 -> 2, anything else -> 1."""
    return F.when(score.isin(0, 1), F.lit(0)).when(score.isin(3, 4), F.lit(2)).otherwise(F.lit(1))


def integer_mean(scores: Column, empty_value: int = 2) -> Column:
    """Integer mean of an array of non-negative ints; ``empty_value`` when empty."""
    total = F.aggregate(scores, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.size(scores) == 0, F.lit(empty_value)) \
        .otherwise(F.floor(total / F.size(scores)).cast("int"))


def ensemble_label(nb_class: Column, sentence_class: Column) -> Column:
    """Name the sum of the two three-class verdicts; opposite verdicts cancel."""
    names = F.array(*[F.lit(n) for n in ENSEMBLE_NAMES])
    return F.element_at(names, (nb_class + sentence_class + 1).cast("int"))


def support_rule(label: Column, margin: Column, team1: Column, team2: Column,
                 corrected: bool = False) -> Column:
    """Team backed by a post given its label and mention margin.

    Praise backs the more-mentioned team, criticism its rival.  As originally
    written, the strongest praise (ExtremePositive) is credited to the rival;
    ``corrected`` treats it as praise.  A zero margin is always Neutral.
    """
    praise = ["MildlyPositive"] + (["ExtremePositive"] if corrected else [])
    rival = NEGATIVE_LABELS + ([] if corrected else ["ExtremePositive"])
    return (F.when(label.isin(*praise) & (margin > 0), team1)
            .when(label.isin(*praise) & (margin < 0), team2)
            .when(label.isin(*rival) & (margin > 0), team2)
            .when(label.isin(*rival) & (margin < 0), team1)
            .otherwise(F.lit("Neutral")))

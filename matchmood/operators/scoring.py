"""Sentence scoring and the five-label ensemble.

The sentence scorer rates each sentence 0 (very negative) to 4 (very
positive) as ``clamp(2 + positive hits - negative hits, 0, 4)`` over
lower-cased tokens, a lexicon stand-in for the pretrained neural scorer the
original pipeline called.  A post's sentence class is the integer mean of its
sentence scores folded to three classes; the Naive Bayes class and the
sentence class add up to one of five labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmood.functions.labels import ensemble_label, fold_five_to_three, integer_mean
from matchmood.functions.text import clean_letters, sentence_tokens, utf16_buckets, whitespace_tokens
from matchmood.operators.bayes import NUM_BUCKETS, NaiveBayesModel, hashed_words
from matchmood.sources.reference import Lexicon


def lexicon_hits(tokens: Column, words: tuple[str, ...]) -> Column:
    """Tokens (lower-cased) found in ``words``, repeats counted."""
    if not words:
        return F.lit(0)
    return F.size(F.filter(tokens, lambda t: F.lower(t).isin(*words)))


def sentence_score(tokens: Column, lexicon: Lexicon) -> Column:
    raw = F.lit(2) + lexicon_hits(tokens, lexicon.positive) - lexicon_hits(tokens, lexicon.negative)
    return F.least(F.lit(4), F.greatest(F.lit(0), raw))


def sentence_scores(text: Column, lexicon: Lexicon, corrected: bool = False) -> Column:
    """``array<int>`` of sentence scores of a post, in sentence order."""
    return F.transform(sentence_tokens(text, split_first=corrected), lambda s: sentence_score(s, lexicon))


def sentence_class(text: Column, lexicon: Lexicon, corrected: bool = False) -> Column:
    """Three-class verdict of the sentence scorer; a post without sentences is neutral.

    Prefer ``with_sentence_class`` on DataFrames: it computes the scores once.
    """
    return fold_five_to_three(integer_mean(sentence_scores(text, lexicon, corrected)))


def with_sentence_class(df: DataFrame, lexicon: Lexicon, corrected: bool = False, text_col: str = "text",
                        keep_detail: bool = False) -> DataFrame:
    """Add ``sentence_class`` (and with ``keep_detail`` ``n_sentences``, ``mean_score``).

    Intermediate arrays are materialised as columns so each is computed once
    per row (Catalyst keeps a costly expression in its own projection when it
    is referenced more than once).
    """
    out = df.withColumn("__scores", sentence_scores(F.col(text_col), lexicon, corrected))
    out = out.withColumn("__mean", integer_mean(F.col("__scores")))
    out = out.withColumn("sentence_class", fold_five_to_three(F.col("__mean")).cast("int"))
    if keep_detail:
        out = (out.withColumn("n_sentences", F.size("__scores").cast("int"))
               .withColumn("mean_score", F.col("__mean").cast("int")))
    return out.drop("__scores", "__mean")


def with_labels(df: DataFrame, lexicon: Lexicon, model: NaiveBayesModel, corrected: bool = False,
                text_col: str = "text", keep_scores: bool = False) -> DataFrame:
    """Add ``nb_class``, ``sentence_class`` and ``label`` for the text column.

    Default: character-hashed model and sentences cut after cleaning.
    Corrected: word-hashed model (``model`` must be the word model) and
    sentences cut before cleaning.
    """
    if corrected:
        out = hashed_words(df, text_col, "__features")
        scores = model.scores_from_sparse(F.col("__features"))
    else:
        out = df.withColumn("__features", utf16_buckets(F.col(text_col), NUM_BUCKETS))
        scores = model.scores_from_buckets(F.col("__features"))
    names = [f"score_{label}" for label in model.labels]
    out = out.select("*", *[s.alias(n) for s, n in zip(scores, names)]).drop("__features")
    out = out.withColumn("nb_class", model.predict([F.col(n) for n in names]))
    out = with_sentence_class(out, lexicon, corrected, text_col)
    out = out.withColumn("label", ensemble_label(F.col("nb_class"), F.col("sentence_class")))
    if not keep_scores:
        out = out.drop(*names)
    return out


def stop_word_split(text: Column, lexicon: Lexicon) -> tuple[Column, Column]:
    """(kept tokens, tokens removed) of the cleaned text; stop words are case-sensitive."""
    tokens = whitespace_tokens(clean_letters(text))
    if lexicon.stop:
        kept = F.filter(tokens, lambda t: ~t.isin(*lexicon.stop))
    else:
        kept = tokens
    return kept, F.size(tokens) - F.size(kept)


def with_polarity(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add one-hot ``pos``, ``neg``, ``neutral`` from lexicon hits after stop-word removal."""
    kept, _ = stop_word_split(F.col(text_col), lexicon)
    out = df.withColumn("__kept", kept)
    out = (out.withColumn("__p", lexicon_hits(F.col("__kept"), lexicon.positive))
           .withColumn("__n", lexicon_hits(F.col("__kept"), lexicon.negative)))
    return (out.withColumn("pos", (F.col("__p") > F.col("__n")).cast("int"))
            .withColumn("neg", (F.col("__n") > F.col("__p")).cast("int"))
            .withColumn("neutral", (F.col("__p") == F.col("__n")).cast("int"))
            .drop("__kept", "__p", "__n"))

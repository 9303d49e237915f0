"""Toxic passages by a linear-chain conditional random field.

The field tags each word of a text as toxic or not, from the word's spelling and its neighbours' tags.  Labels exist for
whole documents only, so words are labelled first: a word of a toxic document is toxic if its spelling is found in toxic
documents far more often than chance allows.  Forward-backward marginals give each word's probability; a document's
score follows from how many toxic words are expected in it, given its length, since long texts may hold one by chance.
The words above one half are its offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmood.llm.memory import forget
from matchmood.llm.tables import slices

#: Documents that score at least this count as toxic.
TOXIC = 0.3
#: Labelled documents that the field is fitted on, at most; chosen by a hash of their id.
FIT_DOCUMENTS = 2500
#: Spelling features share this many weights.
WEIGHTS = 1 << 18
#: Words in a training sequence; whole documents are cut into such sequences.
FIT_WORDS = 100
#: Bytes of text that are scored at once; a longer text is scored alone.
SLICE_BYTES = 4_000_000
SIGNS = re.compile(r"^\W+|\W+$")


def spelling(word: str) -> list[str]:
    """What the field sees of a word: all of it, its first letters and its last ones."""
    word = SIGNS.sub("", word)
    return [word, *(f"{word[:k]}-" for k in range(3, 10) if len(word) >= k), *(f"-{word[-k:]}" for k in (3, 4) if len(word) > k)] if word else []


def slots(word: str) -> list[int]:
    return [xxhash.xxh64_intdigest(f) % WEIGHTS for f in spelling(word)]


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word to be toxic, for texts laid end to end, and the expected number of steps between tags.

    ``scores`` are the words' log-odds by spelling, ``steps`` the 2 x 2 log-weights from one tag to the next.  All texts
    advance together, one word at a time, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, longest = (np.cumsum(lengths) - lengths)[order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    odds, t = np.exp(np.clip(scores, -30, 30)), np.exp(steps)
    ahead, behind = np.empty(len(scores)), np.ones(len(scores))  # share of tag 1 from the left; weight of 1 against 0 from the right
    p = np.zeros(len(lengths))
    for k in range(longest):
        at, p = starts[: active[k]] + k, p[: active[k]]
        toxic, clean = odds[at] * (p * t[1, 1] + (1 - p) * t[0, 1]), p * t[1, 0] + (1 - p) * t[0, 0]
        p = toxic / (toxic + clean)
        ahead[at] = p
    for k in range(longest - 2, -1, -1):
        at = starts[: active[k + 1]] + k
        later = odds[at + 1] * behind[at + 1]
        behind[at] = (t[1, 0] + t[1, 1] * later) / (t[0, 0] + t[0, 1] * later)
    found = ahead * behind / (ahead * behind + 1 - ahead)
    inner = np.ones(len(scores), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    p, later = ahead[at - 1], odds[at] * behind[at]
    pair = np.stack([(1 - p) * t[0, 0], (1 - p) * t[0, 1] * later, p * t[1, 0], p * t[1, 1] * later])
    return found, (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2) if len(at) else np.zeros((2, 2))


class WordScores(dict):
    """Log-odds of words by spelling, remembered while there is room."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= 200_000:
            self.clear()
        score = self[word] = self.bias + float(self.weights[slots(word)].sum())
        return score


@dataclass
class Field:
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    document: np.ndarray  # weights of evidence()


def evidence(found: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document's score depends on: a constant, its expected number of toxic words, and its length."""
    totals = np.r_[0.0, np.cumsum(found)]
    ends = np.cumsum(lengths)
    expected = np.maximum(totals[ends] - totals[ends - lengths], 0)
    return np.column_stack([np.ones(len(lengths)), np.log(expected + 0.02), np.log1p(lengths)])


def share(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))


def fit_documents(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near zero by a weak prior."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = share(x, weights)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), x.T @ (toxic - p) - 0.1 * weights)
    return weights


def toxic_spellings(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Features that toxic documents hold, once or repeatedly, far more often than chance allows, given how many features
    there are."""
    counts = Counter(), Counter()
    for words, label in zip(texts, toxic):
        held = Counter(f for w in words for f in spelling(w))
        counts[label].update(held.keys())
        counts[label].update((f,) for f, n in held.items() if n > 1)
    part = min(max(sum(toxic), 1) / max(len(toxic), 1), 0.999)
    least = 2 * log(len(counts[0].keys() | counts[1].keys()) + 1) + 4

    def excess(bad: int, good: int) -> float:
        n = bad + good
        return 2 * (bad * log(bad / (part * n)) + (good * log(good / ((1 - part) * n)) if good else 0))

    return {f if isinstance(f, str) else f[0] for f, bad in counts[1].items() if bad >= counts[0][f] and bad > part * (bad + counts[0][f]) and excess(bad, counts[0][f]) > least}


def fit_field(texts: list[str], toxic: list[bool], rounds: int = 30) -> Field:
    """Fit the field on documents with labels, by gradient steps of adaptive size."""
    field = Field(np.zeros(WEIGHTS), -6.0, np.zeros((2, 2)), np.array([-6.0, 0, 0]))
    words = [t.lower().split() for t in texts]
    known = toxic_spellings(words, toxic)
    if not known:
        return field
    types: dict[str, int] = {}
    ids = np.fromiter((types.setdefault(w, len(types)) for ws in words for w in ws), np.int64)
    bad = np.array([bool(known.intersection(spelling(w))) for w in types], bool)
    label = bad[ids] & np.repeat(toxic, [len(w) for w in words])
    lengths = np.array([min(FIT_WORDS, len(w) - k) for w in words for k in range(0, len(w), FIT_WORDS)])
    features = [slots(w) for w in types]
    of, slot = np.repeat(np.arange(len(types)), [len(f) for f in features]), np.array([s for f in features for s in f], np.int64)
    inner = np.ones(len(ids), bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * label[at - 1] + label[at], minlength=4).reshape(2, 2)
    value = np.concatenate([field.weights, [field.bias], field.steps.ravel()])
    squares = np.full(len(value), 1e-8)
    for _ in range(rounds):
        scores = np.bincount(of, value[slot], len(types)) + value[WEIGHTS]
        found, steps = marginals(scores[ids], lengths, value[-4:].reshape(2, 2))
        wrong = np.bincount(ids, label - found, len(types))
        slope = np.concatenate([np.bincount(slot, wrong[of], WEIGHTS), [wrong.sum()], (seen - steps).ravel()]) - 0.1 * value
        squares += slope**2
        value = value + 1.0 * slope / np.sqrt(squares)
    whole = np.array([len(w) for w in words])
    found, _ = marginals((np.bincount(of, value[slot], len(types)) + value[WEIGHTS])[ids], whole, value[-4:].reshape(2, 2))
    return Field(value[:WEIGHTS], value[WEIGHTS], value[-4:].reshape(2, 2), fit_documents(evidence(found, whole), np.array(toxic, float)))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        documents: int = FIT_DOCUMENTS) -> Field:
    """Fit the field on at most ``documents`` labelled documents.  Rows without a text or a label aren't used; without
    toxic ones, nothing will be found toxic."""
    chosen = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(toxic).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    rows = given.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit_field([r.text for r in rows], [r.toxic > 0 for r in rows])


def score(docs: DataFrame, field: Field, text: str = "text", *more: Column) -> DataFrame:
    """Per row of ``docs``: toxicity (0 to 1) and toxic_spans (start and end in the text, and probability), after the
    columns ``more``.  Null and empty texts are scored like any without
    toxic words."""
    given = docs.select(*more, F.col(text).alias("toxicity_text"))
    kept = given.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        known = WordScores(field.weights, field.bias)
        for batch in slices(batches, "toxicity_text", SLICE_BYTES):
            texts = [t or "" for t in batch["toxicity_text"].to_pylist()]
            words = [t.lower().split() for t in texts]
            lengths = np.array([len(w) for w in words], np.int64)
            found, _ = marginals(np.concatenate([np.zeros(0), *[np.fromiter(map(known.__getitem__, w), float, len(w)) for w in words]]), lengths, field.steps)
            ends = np.cumsum(lengths)
            total = share(evidence(found, lengths), field.document)
            spans: list[list[dict]] = [[] for _ in texts]
            hits = np.flatnonzero(found >= 0.5)
            for i in np.unique(np.searchsorted(ends, hits, "right")).tolist():
                own = found[ends[i] - lengths[i] : ends[i]]
                places = [m.span() for m in re.finditer(r"\S+", texts[i])]
                spans[i] = [{"start": places[k][0], "end": places[k][1], "probability": float(own[k])} for k in np.flatnonzero(own >= 0.5).tolist() if k < len(places)]
            kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(total), pa.array(spans, kind)], names=[*kept, "toxicity", "toxic_spans"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema if f.name in kept)
    return given.mapInArrow(run, schema + "toxicity double, toxic_spans array<struct<start: int, end: int, probability: double>>")

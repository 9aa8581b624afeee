"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages of which only the document's label is known.
Every passage is encoded, a gated attention layer learns from the document labels
how much each passage tells, and the attention-weighted sum of the encodings is
scored.  One passage of junk can so mark a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import Words, in_parts, text_slices

#: Words in a passage.
PASSAGE_WORDS = 48
#: Share of words falling into each of these many hash buckets, beside the counted traits.
WORD_BUCKETS = 24
TRAITS = 14
FEATURES = TRAITS + WORD_BUCKETS

_CLASSES = np.zeros((256, 8), np.float32)
for _i, _bytes in enumerate((
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"{}[]()=_/\\@+~^\"'", bytes(range(128, 256)), bytes(range(97, 123)),
)):
    _CLASSES[list(_bytes), _i] = 1


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the index of each passage's text.

    A text without words has one passage of zeros, so that every text has a score.
    """
    words = Words(texts)
    n_texts, n = len(texts), len(words)
    per_text = np.diff(words.first)
    passages = np.maximum(1, -(-per_text // PASSAGE_WORDS))
    owner = np.repeat(np.arange(n_texts), passages)
    out = np.zeros((len(owner), FEATURES), np.float32)
    if not n:
        return out, owner
    begin = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(n) - words.first[words.text]
    passage = begin[words.text] + place // PASSAGE_WORDS
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    filled = passage[starts]
    count = np.diff(np.append(starts, n)).astype(np.float32)

    sizes = (words.stops - words.starts).astype(np.float32)
    length = np.add.reduceat(sizes, starts)
    # Counts per byte class, by differences of running totals at the passages' first bytes.
    edges = np.append(words.starts[starts], len(words.data))
    for i in range(_CLASSES.shape[1]):
        total = np.concatenate([[0], np.cumsum(_CLASSES[:, i][words.data], dtype=np.float64)])
        out[filled, i] = np.diff(total[edges]) / length
    hashes = words.word_hashes()
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])])
    order = np.lexsort((hashes, passage))
    again = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])])
    repeats = np.bincount(passage[order][again], minlength=len(owner))[filled]
    out[filled, 8] = np.add.reduceat(same.astype(np.float32), starts) / count
    out[filled, 9] = repeats / count
    out[filled, 10] = length / count / 10
    out[filled, 11] = np.log1p(count) / 4
    out[filled, 12] = np.log1p(per_text[owner[filled]]) / 8
    out[filled, 13] = 1
    bucket = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    shares = np.bincount(passage * WORD_BUCKETS + bucket, minlength=len(owner) * WORD_BUCKETS)
    out[filled, TRAITS:] = shares.reshape(-1, WORD_BUCKETS)[filled] / count[:, None]
    return out, owner


def document_passages(texts: list[str | None]) -> list[np.ndarray]:
    """The ``passage_features`` of each text."""
    x, owner = passage_features(texts)
    return np.split(x, np.searchsorted(owner, np.arange(1, len(texts))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    encode: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, hidden: int = 16, inner: int = 8) -> "AttentionModel":
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        return cls(draw(FEATURES, hidden), draw(hidden, inner), draw(hidden, inner), draw(inner), np.zeros(hidden), np.zeros(1))

    def forward(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple:
        """The documents' scores and what the gradient needs; ``starts`` has each one's first passage."""
        h = np.tanh(x @ self.encode)
        v, g = np.tanh(h @ self.value), _sigmoid(h @ self.gate)
        weight = (v * g) @ self.attend
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        pooled = np.add.reduceat(weight[:, None] * h, starts)
        return _sigmoid(pooled @ self.score + self.bias), h, v, g, weight, pooled

    def gradients(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of the fields."""
        p, h, v, g, weight, pooled = self.forward(x, starts, owner)
        error = (p - y) / len(y)
        d_pooled = (error[:, None] * self.score)[owner]
        d_weight = (d_pooled * h).sum(1)
        d_logit = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[owner])
        d_v = d_logit[:, None] * self.attend * g * (1 - v * v)
        d_g = d_logit[:, None] * self.attend * v * g * (1 - g)
        d_h = (weight[:, None] * d_pooled + d_v @ self.value.T + d_g @ self.gate.T) * (1 - h * h)
        return [x.T @ d_h, h.T @ d_v, h.T @ d_g, (v * g).T @ d_logit, pooled.T @ error, error.sum(keepdims=True)]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for part in text_slices(texts):
            x, owner = passage_features(texts[part])
            out[part] = self.forward(x, np.flatnonzero(np.diff(owner, prepend=-1)), owner)[0]
        return out


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 64, seed: int = 7) -> AttentionModel:
    """Fit by Adam on the given documents' passages; without any, every score is one half."""
    rng = np.random.default_rng(seed)
    model = AttentionModel.new(rng)
    if not len(bags):
        return model
    fields = list(vars(model))
    moments = [(np.zeros_like(vars(model)[f]), np.zeros_like(vars(model)[f])) for f in fields]
    steps = max(epochs * -(-len(bags) // batch), 600)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(-(-steps * batch // len(bags)))])
    for step in range(steps):
        chosen = order[step * batch : (step + 1) * batch]
        sizes = np.array([len(bags[i]) for i in chosen])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        owner = np.repeat(np.arange(len(chosen)), sizes)
        found = model.gradients(np.concatenate([bags[i] for i in chosen]), starts, owner, labels[chosen])
        rate = 0.01 * (1 - step / steps) + 1e-4
        for name, grad, (m, s) in zip(fields, found, moments):
            weights = vars(model)[name]
            grad = grad + 1e-4 * weights
            m += 0.1 * (grad - m)
            s += 0.01 * (grad * grad - s)
            weights -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.99 ** (step + 1))) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 3000) -> AttentionModel:
    """Fit on a sample of at most ``rows`` labelled documents of ``docs``.

    All passages of a text count, as in scoring.  Their features are computed where
    the texts are, and only they are collected.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        found = (x for texts in in_parts(texts) for part in text_slices(texts) for x in document_passages(texts[part]))
        return pa.array([x.tobytes() for x in found], pa.binary())

    sample = labelled_sample(docs, labels, label, rows).select(features("text").alias("passages"), "label").toPandas()
    return fit([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in sample["passages"]], sample["label"].to_numpy(float))


def score(model: AttentionModel, text: str | Column) -> Column:
    """The probability that a text is of good quality; null and empty texts have one too."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.scores, in_parts(texts))]))

    return scored(text)

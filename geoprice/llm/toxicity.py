"""Toxicity by weak supervision.

Many weak voters look at a document: words of an insult lexicon, word beginnings
found more often in toxic documents, and patterns such as several hits in one
text.  A generative label model estimates how accurate each voter is and which
voters repeat one another, and turns their votes into a posterior label.  A linear
classifier over hashed word beginnings learns those posteriors and scores texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import Words, in_parts, mix, text_slices

#: Common English insults; any of them in a text is a vote for toxic.
INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless",
    "disgusting", "dumb", "imbecile", "bastard", "filth", "vermin", "retard", "freak", "jerk",
)
#: Word beginnings looked at, in bytes; 0 is the whole word.
STEMS = (0, 5, 7, 9)
#: A stem counts as its own feature at one, at two and at four occurrences.
TIMES = (1, 2, 4)
BUCKETS = 1 << 18
#: The last features are not hashed: a lexicon word at all, and two of them or more.
LEXICON_FEATURES = (BUCKETS - 1, BUCKETS - 2)


def stem_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text index, feature), each once: the stems of a text and how often it has them."""
    words = Words([(t or "").lower() for t in texts])
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Punctuation around a word does not make it another word.
    letter = np.ones(256, bool)
    letter[[b for b in range(128) if not chr(b).isalnum()]] = False
    starts, stops = words.starts.copy(), words.stops.copy()
    for _ in range(4):
        starts += (starts < stops) & ~letter[words.data[np.minimum(starts, len(words.data) - 1)]]
        stops -= (starts < stops) & ~letter[words.data[stops - 1]]
    kept = starts < stops
    starts, stops, text = starts[kept], stops[kept], words.text[kept]
    insults = np.bincount(text[np.isin(words.hash(starts, stops), Words(INSULTS).word_hashes())], minlength=len(texts))
    found = [(hit := np.flatnonzero(insults > least), np.full(len(hit), own)) for least, own in enumerate(LEXICON_FEATURES)]
    for kind, size in enumerate(STEMS):
        long = stops - starts > size if size else slice(None)
        begin, end, owner = starts[long], stops[long], text[long]
        stem = words.hash(begin, begin + size if size else end)
        key = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (mix(stem + np.uint64(kind)) >> np.uint64(24)))
        if not len(key):
            continue
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        times = np.diff(np.append(first, len(key)))
        for level, least in enumerate(TIMES):
            hit = key[first[times >= least]]
            feature = mix((hit & np.uint64((1 << 40) - 1)) * np.uint64(len(TIMES)) + np.uint64(level))
            found.append(((hit >> np.uint64(40)).astype(np.int64), (feature % np.uint64(BUCKETS - len(LEXICON_FEATURES))).astype(np.int64)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def lexicon_votes(texts: list[str | None], lexicon: tuple[str, ...] = INSULTS) -> np.ndarray:
    """One column per lexicon word: 1 where the text has it, at a word's beginning."""
    wanted = Words(list(lexicon)).word_hashes()
    out = np.zeros((len(texts), len(lexicon)), bool)
    words = Words([(t or "").lower() for t in texts])
    sizes = np.array([len(w) for w in lexicon])
    for size in np.unique(sizes):
        fits = words.stops - words.starts >= size
        hashes, text = words.hash(words.starts[fits], words.starts[fits] + size), words.text[fits]
        for j in np.flatnonzero(sizes == size):
            out[text[hashes == wanted[j]], j] = True
    return out


def document_features(texts: list[str | None]) -> list[np.ndarray]:
    """What training needs of each text: its features, and its lexicon votes numbered from ``BUCKETS``."""
    text, feature = stem_features(texts)
    voted, word = np.nonzero(lexicon_votes(texts))
    text, feature = np.append(text, voted), np.append(feature, word + BUCKETS).astype(np.int32)
    order = np.argsort(text, kind="stable")
    return np.split(feature[order], np.searchsorted(text[order], np.arange(1, len(texts))))


def label_model(votes: np.ndarray, prior: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the positive class for each row of ``votes``.

    Expectation-maximisation over a two-class model.  Each voter has a rate of
    voting in either class.  Voters that agree beyond what the class explains are
    correlated, and share one voice between them: a voter's evidence is divided by
    one plus the sum of its residual correlations.  ``prior`` is each row's own
    probability before any vote: it keeps the two classes from drifting apart from
    what they are meant to be.
    """
    v = votes.astype(float)
    q = prior.astype(float).copy()
    for _ in range(rounds):
        rate = np.stack([(((1 - w)[:, None] * v).sum(0) + 0.05) / ((1 - w).sum() + 1) for w in (q, 1 - q)])
        residual = v - (rate[0] + np.outer(q, rate[1] - rate[0]))
        spread = residual.std(0) + 1e-6
        correlation = np.abs((residual.T @ residual) / len(v) / np.outer(spread, spread))
        np.fill_diagonal(correlation, 0)
        correlation[correlation < 0.1] = 0
        voice = 1 / (1 + correlation.sum(0))
        odds = np.log(prior / (1 - prior)) + v @ (voice * np.log(rate[1] / rate[0])) + (1 - v) @ (voice * np.log((1 - rate[1]) / (1 - rate[0])))
        q = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return q


@dataclass
class ToxicityModel:
    """Linear weights over the hashed features that occur in training, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        dense = np.zeros(BUCKETS)
        dense[self.features] = self.weights
        out = np.empty(len(texts))
        for part in text_slices(texts):
            text, feature = stem_features(texts[part])
            out[part] = np.bincount(text, dense[feature], minlength=part.stop - part.start)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def fit(found: list[np.ndarray], labels: np.ndarray, voters: int = 300, seed: int = 7) -> ToxicityModel:
    """Choose voters, label the documents by the label model, and fit the classifier.

    ``found`` has the ``document_features`` of each document.
    Labels pick the voters and are the label model's prior.  Without documents of
    both classes the score is the share of toxic ones, or one half without any.
    """
    if not len(found) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    row, feature = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found]), np.concatenate(found)
    vote = feature >= BUCKETS
    named = np.zeros((len(found), len(INSULTS)), bool)
    named[row[vote], feature[vote] - BUCKETS] = True
    row, feature = row[~vote], feature[~vote]
    toxic, n_toxic, n_clean = labels[row] > 0, labels.sum(), (labels == 0).sum()
    ill = np.bincount(feature[toxic], minlength=BUCKETS)
    well = np.bincount(feature[~toxic], minlength=BUCKETS)
    # How sure it is that a feature is commoner in toxic documents, in standard errors.
    log_ratio = np.log((ill + 0.5) / (n_toxic + 1)) - np.log((well + 0.5) / (n_clean + 1))
    sureness = log_ratio / np.sqrt(1 / (ill + 0.5) + 1 / (well + 0.5))
    best = np.flatnonzero((sureness > 2) & (log_ratio > 1) & (ill >= 3))
    best = best[np.argsort(-sureness[best], kind="stable")][:voters]
    column = np.full(BUCKETS, -1)
    column[best] = np.arange(len(best))
    mined = np.zeros((len(found), len(best)), bool)
    used = column[feature] >= 0
    mined[row[used], column[feature[used]]] = True
    votes = np.concatenate([mined, named, (named.sum(1) >= 2)[:, None], (mined.sum(1) >= 3)[:, None]], axis=1)
    votes = votes[:, votes.any(0) & ~votes.all(0)]
    prior = np.clip(labels, 0.05, 0.95)
    target = label_model(votes, prior) if votes.shape[1] else prior

    # Logistic regression on the posteriors, over the features seen in three documents or more.
    known = np.flatnonzero(ill + well >= 3)
    known = known[np.abs(log_ratio[known]) > 0.7]
    column[:] = -1
    column[known] = np.arange(len(known))
    used = column[feature] >= 0
    row, feature = row[used], column[feature[used]]
    weights, bias = np.zeros(len(known)), float(np.log((target.sum() + 0.5) / (len(target) - target.sum() + 0.5)))
    squares, own = np.full(len(known), 1e-6), 1e-6
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[feature], minlength=len(found)) + bias, -30, 30)))
        error = p - target
        grad = np.bincount(feature, error[row], minlength=len(known)) / len(found) + 2e-4 * weights
        squares += grad * grad
        own += error.mean() ** 2
        weights -= 0.1 * grad / np.sqrt(squares)
        bias -= 0.1 * error.mean() / np.sqrt(own)
    return ToxicityModel(known, weights, bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 4000) -> ToxicityModel:
    """Fit on a sample of at most ``rows`` labelled documents of ``docs``.

    Features are those of whole texts, as in scoring.  They are computed where the
    texts are, and only they are collected.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        found = (f for texts in in_parts(texts) for part in text_slices(texts) for f in document_features(texts[part]))
        return pa.array([f.tobytes() for f in found], pa.binary())

    sample = labelled_sample(docs, labels, label, rows).select(features("text").alias("found"), "label").toPandas()
    return fit([np.frombuffer(f, np.int32) for f in sample["found"]], sample["label"].to_numpy(float))


def score(model: ToxicityModel, text: str | Column) -> Column:
    """The probability that a text is toxic; null and empty texts have one too."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.scores, in_parts(texts))]))

    return scored(text)

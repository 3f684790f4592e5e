"""Toxic passages and document scores from a linear-chain conditional random field.

Documents carry the labels, so the training tokens are labelled first: a word, or
the beginning of a word, that toxic documents have far more often than chance
allows, and others hardly ever, is toxic.  The field then learns weights for
spelling features and for the change between clean and toxic words.  To score a
text, forward and backward messages give every word its marginal probability;
together these give the document's score and the offsets of its toxic spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 3_000
"""Labelled documents that a field is fitted on, at most; taken in the order of a hash."""

FEATURES = 1 << 18
STEPS = 80
NEGLIGIBLE = 0.01
"""A smaller marginal counts as none, so that length alone never makes a text toxic."""

SLICE_WORDS = 200_000
CACHED_WORDS = 200_000
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_WORD = re.compile(r"\S+")


def _terms(word: str) -> tuple[str, ...]:
    """What the word may be known by: itself and its beginnings."""
    return (f"={word}", *(f"^{word[:n]}" for n in (4, 5) if len(word) >= n))


def _features(word: str) -> list[int]:
    return [zlib.crc32(term.encode("utf-8", "surrogatepass")) % FEATURES for term in _terms(word)]


def toxic_terms(words: list[set[str]], toxic: np.ndarray) -> set[str]:
    """Terms tied to toxic documents, given each document's words.

    Of the terms in d documents, a share of prevalence ** d would be in toxic ones
    only by chance.  Terms count where those found are ten times as many.  For
    toxic documents left without any, the terms that most of them share follow.
    """
    distinct: list[int] = []
    for i in np.flatnonzero(toxic):  # copies of one document are one piece of evidence
        if all(2 * len(words[i] & words[j]) <= min(len(words[i]), len(words[j])) for j in distinct):
            distinct.append(int(i))
    clean = np.flatnonzero(~toxic)
    found = Counter(term for i in distinct for term in {t for w in words[i] for t in _terms(w)})
    elsewhere = Counter(term for i in clean for term in {t for w in words[i] for t in _terms(w)})
    prevalence = len(distinct) / max(1, len(distinct) + len(clean))
    frequency = Counter((found + elsewhere).values())
    only = {term: n for term, n in found.items() if n >= 3 and elsewhere[term] <= n // 50}
    counts = Counter(only.values())
    terms = {term for term, n in only.items() if 10 * frequency[n] * prevalence**n <= counts[n]}
    known = lambda i: any(term in terms for word in words[i] for term in _terms(word))
    while unknown := [i for i in distinct if not known(i)]:
        shared = Counter(term for i in unknown for term in {t for w in words[i] for t in _terms(w) if t in only})
        spellings = Counter(term for i in unknown for word in words[i] for term in _terms(word) if term in shared)
        best = max(shared, key=lambda term: (shared[term], spellings[term], term), default=None)
        if best is None or shared[best] < 3:
            break
        terms.add(best)
    return terms


def _sweep(emission: np.ndarray, first: np.ndarray, edge: float, enter: float, leave: float, stay: float) -> np.ndarray:
    """Log odds of each word, given it and all words before it in its document.

    Each odds depend on the one before; only those whose predecessor has changed
    are computed again, which soon are none.
    """
    odds = emission + edge
    at = np.flatnonzero(~first)
    while len(at):
        before = odds[at - 1]
        new = emission[at] + np.logaddexp(enter, stay + before) - np.logaddexp(0, leave + before)
        changed = np.abs(new - odds[at]) > 1e-7
        odds[at] = new
        at = at[changed] + 1
        at = at[at < len(odds)]
        at = at[~first[at]]
    return odds


@dataclass
class ToxicityModel:
    """Feature weights and the log weights of entering, leaving and staying in toxic words."""

    weights: dict[int, float] = field(default_factory=dict)
    bias: float = -12.0
    changes: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in _features(word.strip(EDGES)))

    def messages(self, emission: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward odds, and backward odds that include the word itself."""
        enter, leave, stay = self.changes
        last = np.append(first[1:], True)
        ahead = _sweep(emission, first, enter, enter, leave, stay)
        return ahead, _sweep(emission[::-1], last[::-1], 0.0, leave, enter, stay)[::-1]

    def marginals(self, emission: np.ndarray, first: np.ndarray) -> np.ndarray:
        ahead, back = self.messages(emission, first)
        return 1 / (1 + np.exp(-np.clip(ahead + back - emission, -30, 30)))


def fit(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Fit a field to labelled texts.  Without any toxic text it finds nothing toxic."""
    toxic = np.array(toxic, bool)
    tokens = [[word.strip(EDGES) for word in text.lower().split()] for text in texts]
    terms = toxic_terms([set(words) for words in tokens], toxic)
    if not terms:
        return ToxicityModel()
    chosen = [*np.flatnonzero(toxic), *np.flatnonzero(~toxic)[: max(50, int(toxic.sum()))]]
    sequences = [tokens[i] for i in chosen if tokens[i]]
    first = np.concatenate([np.arange(len(words)) == 0 for words in sequences])
    codes, vocabulary = pd.factorize(np.array([word for words in sequences for word in words], object))
    marked = np.array([any(term in terms for term in _terms(word)) for word in vocabulary])
    owner, feature = np.array([(i, f) for i, word in enumerate(vocabulary) for f in _features(word)]).T
    used, feature = np.unique(feature, return_inverse=True)

    label = marked[codes].astype(float)
    model, rest = ToxicityModel(bias=-4.0), np.flatnonzero(~first)
    values = np.zeros(len(used) + 4)  # feature weights, bias, enter, leave, stay
    values[-4] = model.bias
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    pairs = lambda a, b: np.array([((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()])
    for step in range(1, STEPS + 1):
        model.changes = tuple(values[-3:])
        emission = (values[-4] + np.bincount(owner, values[feature], len(vocabulary)))[codes]
        ahead, back = model.messages(emission, first)
        expected = 1 / (1 + np.exp(-np.clip(ahead + back - emission, -30, 30)))
        enter, leave, stay = model.changes
        a, b = ahead[rest - 1], back[rest]
        joint = np.stack([np.zeros_like(a), enter + b, leave + a, stay + a + b])
        joint = np.exp(joint - joint.max(axis=0))
        joint = (joint / joint.sum(axis=0)).sum(axis=1)
        missed = np.bincount(codes, label - expected, len(vocabulary))
        gradient = np.concatenate([np.bincount(feature, missed[owner], len(used)), [missed.sum()],
                                   pairs(label[rest - 1], label[rest]) - joint[1:]])
        gradient[-3] += (label - expected)[first].sum()
        gradient -= 0.01 * values
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values = values + 0.4 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = {int(f): float(v) for f, v in zip(used, values) if abs(v) > 1e-3}
    return ToxicityModel(weights, float(values[-4]), tuple(values[-3:].tolist()))


def fit_on(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
           max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a field to at most ``max_documents`` labelled rows; rows without a text or a label don't count."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("toxic")).dropna()
    rows = rows.orderBy(F.xxhash64("text"), "toxic").limit(max_documents).collect()
    return fit([row["text"] for row in rows], [row["toxic"] == 1 for row in rows])


class _Emissions(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> float:
        value = self[word] = self._model.emission(word)
        return value


def score_texts(texts: list[str], model: ToxicityModel, emissions: dict[str, float]) -> list[dict]:
    """Score and toxic spans of each text."""
    tokens = [text.lower().split() for text in texts]
    sizes = np.array([len(words) for words in tokens], np.int64)
    emission = np.fromiter((emissions[word] for words in tokens for word in words), float, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    first = np.zeros(len(emission), bool)
    first[starts[sizes > 0]] = True
    marginals = model.marginals(emission, first) if len(emission) else emission
    marginals[marginals < NEGLIGIBLE] = 0
    found = []
    for text, start, size in zip(texts, starts, sizes):
        own = marginals[start : start + size]
        found.append({"score": float(1 - np.prod(1 - own)), "spans": _spans(text, own) if (own >= 0.5).any() else []})
    return found


def _spans(text: str, marginals: np.ndarray) -> list[dict]:
    spans: list[dict] = []
    previous = -2
    for i, word in enumerate(_WORD.finditer(text)):
        if i < len(marginals) and marginals[i] >= 0.5:
            if previous == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            previous = i
    return spans


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and ``spans`` (code point offsets, end exclusive) of a text.

    A null, empty or blank text has the score 0 and no spans.
    """
    kept: list[_Emissions] = []

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        if not kept or len(kept[0]) > CACHED_WORDS:
            kept[:] = [_Emissions(model)]
        found, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text) // 5
            if size > SLICE_WORDS:
                found += score_texts(part, model, kept[0])
                part, size = [], 0
        return pd.DataFrame(found + score_texts(part, model, kept[0]), columns=["score", "spans"])

    return scored(F.coalesce(text.cast("string"), F.lit("")))

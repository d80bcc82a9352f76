"""Language identification by averaged embeddings of hashed subwords."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import MIX

#: Documents that the model is trained on, at most.
EXAMPLES = 3_000
BUCKETS, WIDTH = 1 << 16, 16
GRAMS = (2, 3, 4)
EPOCHS, RATE = 4, 0.5
#: Share of rightly labelled held-back examples whose score is accepted.
ACCEPTED = 0.995
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def subwords(texts: list[str], most: int = 500_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash buckets of all character n-grams inside the words of each text.

    Yields (first text, buckets, offsets by text) for runs of texts of about
    ``most`` characters. Words are lower-cased, and a space marks their ends.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= most):
            size += len(texts[end])
            end += 1
        plain = [f" {NOT_LETTERS.sub(' ', text.lower()).strip()} " for text in texts[start:end]]
        codes = np.frombuffer("".join(plain).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        space = codes == 32
        ends = np.cumsum([len(text) for text in plain])
        found, owners = [], []
        for n in GRAMS:
            count = len(codes) - n + 1
            if count <= 0:
                continue
            value = np.full(count, n, np.uint64)
            inside = np.ones(count, bool)
            for k in range(n):
                value = (value ^ codes[k : k + count]) * np.uint64(MIX[k % 3])
                if 0 < k < n - 1:
                    inside &= ~space[k : k + count]
            if n == 2:
                inside &= ~(space[:-1] & space[1:])
            at = np.flatnonzero(inside)
            found.append((value[at] >> np.uint64(48)).astype(np.int64) % BUCKETS)
            owners.append(np.searchsorted(ends, at, side="right"))
        owner, bucket = np.concatenate([*owners, []]).astype(np.int64), np.concatenate([*found, []]).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        yield start, bucket[order], np.searchsorted(owner[order], np.arange(end - start + 1))
        start = end


@dataclass
class LanguageModel:
    """``weights`` holds each bucket's share in the score of each language."""

    languages: list[str]
    weights: np.ndarray
    least: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language; zeros for a text without letters."""
        result = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return result
        for start, buckets, offsets in subwords(texts):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if b > a:
                    result[start + i] = _softmax(self.weights[buckets[a:b]].mean(0))
        return result


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language(docs: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id", examples: int = EXAMPLES) -> LanguageModel:
    """Train embeddings and a linear softmax by stochastic gradient descent.

    Uses at most ``examples`` documents with a language, picked by a hash of
    their id. One in ten is held back to scale the scores, so that they are
    calibrated, and to set the score below which an answer isn't relied on.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    labelled = labelled.where("language is not null and text is not null")
    chosen = labelled.select(F.xxhash64("id").alias("pick"), "id").distinct().orderBy("pick", "id").limit(examples)
    sample = labelled.join(F.broadcast(chosen.select("id")), "id").toArrow().to_pandas().sort_values(["id", "text"], ignore_index=True)
    languages = sorted(sample["language"].unique())
    rows = [(b[x:y]) for _, b, o in subwords(sample["text"].tolist()) for x, y in zip(o[:-1], o[1:])]
    truth = sample["language"].map(languages.index).to_numpy(int)
    usable = np.array([i for i, row in enumerate(rows) if len(row)], int)
    held, training = usable[::10], np.setdiff1d(usable, usable[::10])
    rng = np.random.default_rng(9)
    embedding, output = rng.normal(0, 0.1, (BUCKETS, WIDTH)), np.zeros((WIDTH, len(languages)))
    bags = {i: np.unique(rows[i], return_counts=True) for i in training}
    for epoch in range(EPOCHS):
        for i in rng.permutation(training):
            buckets, counts = bags[i]
            shares = counts / counts.sum()
            mean = shares @ embedding[buckets]
            error = _softmax(mean @ output)
            error[truth[i]] -= 1
            rate = RATE * (1 - epoch / EPOCHS)
            back = output @ error
            output -= rate * np.outer(mean, error)
            embedding[buckets] -= rate * np.sqrt(len(buckets)) * np.outer(shares, back)
    weights = embedding @ output
    logits = np.array([weights[rows[i]].mean(0) for i in held]).reshape(len(held), len(languages))
    scale = _temperature(logits, truth[held])
    best = _softmax(scale * logits).max(1)[logits.argmax(1) == truth[held]] if len(held) else np.zeros(0)
    return LanguageModel(languages, scale * weights, float(np.quantile(best, 1 - ACCEPTED)) if len(best) else 0.0)


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The scale of the scores under which the held-back labels are likeliest."""
    scales = np.geomspace(0.25, 16, 49)
    if not len(truth):
        return 1.0
    loss = [-np.log(_softmax(s * logits)[np.arange(len(truth)), truth] + 1e-6).mean() for s in scales]
    return float(scales[int(np.argmin(loss))])


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score, accepted`` of whole texts as one struct column.

    Null texts and those without a letter, and all texts for a model that has
    learned no language, are ``und`` with score 0 and not accepted. ``accepted`` is false where the score is lower than nearly all
    right answers had in training.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.scores([text if text and any(map(str.isalpha, text)) else "" for text in batch])
            names = np.array([*model.languages, UNKNOWN], object)
            best = scores.max(1, initial=0.0)
            pick = np.where(best > 0, scores.argmax(1) if scores.shape[1] else 0, len(model.languages))
            yield pd.DataFrame({"lang_pred": names[pick], "score": best, "accepted": (best > 0) & (best >= model.least)})

    return identify(text)

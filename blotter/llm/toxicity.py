"""Toxicity of documents by votes of their nearest labelled examples.

Documents are TF-IDF vectors over all terms of the examples. Each term also counts
by how unevenly the two labels hold it, so that a rare toxic word outweighs the
subject of a text. The neighbours are exactly those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import flat_lists

#: Labelled documents that serve as examples, at most.
EXAMPLES = 6_000
NEIGHBOURS = 15
#: Documents added to each term's count when its labels are compared, so that
#: words of a single example don't weigh most.
SMOOTHING = 3
#: Terms that more than one in so many examples hold are compared as full rows.
COMMON = 12
#: Documents compared with all examples at once, and terms that they hold at most
#: unless a single one has more.
TOGETHER, TERMS_TOGETHER = 32, 100_000
#: Weight of the share of toxic examples in each vote.
PRIOR_WEIGHT = 0.5


def term_hashes(text: Column) -> Column:
    """A hash for each run of letters and digits, lower-cased, in order."""
    terms = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t))


@dataclass
class ToxicityModel:
    """Examples by term: ``rows`` and ``weights`` from ``starts[t]`` to
    ``starts[t + 1]`` are those of term t. A common term has its weights in all
    examples in row ``place[t]`` of ``full`` instead; others have place -1."""

    terms: np.ndarray
    scale: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    place: np.ndarray
    full: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def vectors(self, docs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, index and weight of every known term, each document's
        weights being of unit length."""
        doc, at = _positions(self.terms, docs)
        cells, counts = np.unique(doc * len(self.terms) + at, return_counts=True)
        doc, term = np.divmod(cells, max(len(self.terms), 1))
        weights = (1 + np.log(counts)) * self.scale[term]
        return doc, term, weights / np.sqrt(np.bincount(doc, weights**2, len(docs)))[doc]

    def nearest(self, docs: Sequence[np.ndarray], besides: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each document the examples of largest cosine above 0, of equal
        ones those that come first. With ``besides``, the documents are the
        examples from that one on, and none is its own neighbour."""
        doc, term, weight = self.vectors(docs)
        common = self.place[term] >= 0
        queries = np.zeros((len(docs), len(self.full)), np.float32)
        queries[doc[common], self.place[term[common]]] = weight[common]
        doc, term, weight = doc[~common], term[~common], weight[~common]
        sizes = self.starts[term + 1] - self.starts[term]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(doc * len(self.toxic), sizes) + self.rows[at]
        sums = np.bincount(cells, np.repeat(weight, sizes) * self.weights[at], len(docs) * len(self.toxic))
        cosines = sums.reshape(len(docs), len(self.toxic)) + queries @ self.full
        if besides is not None:
            cosines[np.arange(len(docs)), besides + np.arange(len(docs))] = 0.0
        return [_largest(row) for row in cosines.round(6)]

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        return (cosines @ self.toxic[rows] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT)

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * vote + self.shift))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> ToxicityModel:
    """Index labelled examples and calibrate their votes.

    ``labels`` has two columns, document id and 0/1 label; rows with a null are
    ignored, and at most ``examples`` are used, picked by a hash of the id.
    Document frequencies come from all of ``docs``. Votes are calibrated by a
    logistic curve over the examples, each judged by the others.
    """
    sample = labels.toDF("labelled", "toxic").where("labelled is not null and toxic is not null").distinct()
    sample = F.broadcast(sample.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(examples))
    rows = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text")).join(sample, "labelled")
    found = rows.select("labelled", "toxic", term_hashes(F.col("text")).alias("terms")).toArrow().to_pandas().sort_values("labelled", ignore_index=True)
    toxic = found["toxic"].to_numpy(float)
    terms = np.unique(np.concatenate([*found["terms"], np.zeros(0, np.int64)]).astype(np.int64))
    scale = _idf(docs, text_col, terms) * _telling(terms, found["terms"], toxic)
    model = ToxicityModel(terms, scale, *[np.zeros(0)] * 5, toxic, found["labelled"].to_numpy(), (toxic.sum() + 1) / (len(toxic) + 20))
    _index(model, found["terms"])
    votes = np.array([model.vote(*near) for first, docs in _groups(found["terms"]) for near in model.nearest(docs, besides=first)])
    model.slope, model.shift = _logistic(votes, toxic)
    return model


def _groups(docs: pd.Series) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of documents that are compared at once, with the place of the first."""
    ends = np.cumsum([len(doc) for doc in docs])
    first = 0
    while first < len(docs):
        before = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, before + TERMS_TOGETHER, side="right"))
        last = min(max(last, first + 1), first + TOGETHER, len(docs))
        yield first, docs.iloc[first:last].tolist()
        first = last


def _positions(terms: np.ndarray, docs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Document and index in the sorted ``terms`` of every word that is there."""
    hashes = np.concatenate([*docs, np.zeros(0, np.int64)]).astype(np.int64)
    doc = np.repeat(np.arange(len(docs)), [len(x) for x in docs])
    if not len(terms):
        return doc[:0], doc[:0]
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    return doc[known], at[known]


def _largest(cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0.0
    rows = np.flatnonzero((cosines >= least) & (cosines > 0))
    rows = rows[np.argsort(-cosines[rows], kind="stable")][:NEIGHBOURS]
    return rows, cosines[rows]


def _document_counts(terms: np.ndarray, docs: Sequence[np.ndarray]) -> np.ndarray:
    doc, at = _positions(terms, docs)
    return np.bincount(np.unique(doc * len(terms) + at) % max(len(terms), 1), minlength=len(terms))


def _telling(terms: np.ndarray, docs: pd.Series, toxic: np.ndarray) -> np.ndarray:
    """How far each term's toxic examples are from their expected number, in
    standard deviations."""
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    both, ones = _document_counts(terms, docs.tolist()), _document_counts(terms, docs[toxic == 1].tolist())
    return np.abs(ones - both * share) / np.sqrt((both + SMOOTHING) * share * (1 - share)) + 1e-6


def _idf(docs: DataFrame, text_col: str, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequencies of ``terms`` over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, _, hashes, offsets in flat_lists(batch, "terms"):
                total[:-1] += _document_counts(terms, np.split(hashes.view(np.int64), offsets[1:-1]))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "docs"])

    rows = docs.select(term_hashes(F.col(text_col)).alias("terms"))
    counts = rows.mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    totals = np.zeros(len(terms) + 1)
    totals[counts["term"].to_numpy()] = counts["docs"].to_numpy()
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def _index(model: ToxicityModel, docs: pd.Series) -> None:
    rows, terms, weights = model.vectors(docs.tolist())
    held = np.bincount(terms, minlength=len(model.terms))
    common = held * COMMON > len(docs)
    model.place = np.where(common, np.cumsum(common) - 1, -1)
    model.full = np.zeros((int(common.sum()), len(docs)), np.float32)
    full = common[terms]
    model.full[model.place[terms[full]], rows[full]] = weights[full]
    rows, terms, weights = rows[~full], terms[~full], weights[~full]
    order = np.argsort(terms, kind="stable")
    model.rows, model.weights = rows[order].astype(np.int32), weights[order].astype(np.float32)
    model.starts = np.concatenate([[0], np.cumsum(np.where(common, 0, held))])


def _logistic(votes: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the calibrating curve, by Newton steps with a weak
    prior, so that perfectly parted labels don't drive them off."""
    x = np.stack([votes, np.ones(len(votes))], axis=1)
    start = beta = np.array([8.0, -4.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.05 * (beta - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), gradient)
        beta = beta + np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score, predicted, evidence`` of whole texts as one struct column.

    The score is the calibrated probability of the toxic label, ``predicted``
    is 1 from 0.5 on, and ``evidence`` lists the ids of the nearest examples.
    A text without any term of the examples, as a null or empty one, has no
    neighbours and gets the same low score as other such texts among them.
    """

    @F.pandas_udf("score double, predicted int, evidence array<long>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [near for _, docs in _groups(batch) for near in model.nearest(docs)]
            scores = np.array([model.probability(model.vote(*near)) for near in found], float)
            yield pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype("int32"), "evidence": [model.ids[rows[:5]] for rows, _ in found]})

    return judge(term_hashes(text))

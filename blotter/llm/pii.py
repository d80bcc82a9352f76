"""Personal data in whole texts: exact patterns, then label consistency.

Emails, IP addresses, card and phone numbers are found by pattern. A skip-chain
conditional random field then labels the other words that hold a digit or an @:
neighbours share potentials, and so do distant words that repeat each other, so
that a number written once in full is also found where it recurs in part or with
other spaces and signs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words that the field labels: those with a digit or an @.
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
EDGE = "()[]{}<>.,;:!?\"'"
#: Characters between two candidates that still count as neighbours.
NEAR = 3
#: Words that can be part of a number written with spaces.
NUMBER = re.compile(r"[0-9().+-]+")
#: Digits that two similar numbers end with at least, digits of a number that may
#: follow another one without a gap, and the most digits of a number.
TAIL, FULL, LONGEST = 7, 10, 19
#: Shapes of words are counted in so many hash buckets.
SHAPES = 4096
#: Least probability of a label for a span that no pattern finds.
SURE = 0.9
ROUNDS = 12
#: Log potential of equal labels for words of similar numbers: so many equal
#: digits don't meet by chance, so it outweighs any shape.
TIED = 20.0


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all pattern matches, by start and then kind."""
    found = []
    done = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), "email"))
            done = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match.group()) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _candidates(text: str, spans: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate words and their labels: 0 for none, else 1 + index in KINDS."""
    words = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while start < end and text[start] in EDGE:
            start += 1
        while end > start and text[end - 1] in EDGE:
            end -= 1
        words.append((start, end))
    labels = np.zeros(len(words), np.int64)
    starts = np.array([start for start, _ in words])
    ends = np.array([end for _, end in words])
    for start, end, kind in spans:
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = 1 + KINDS.index(kind)
    return words, labels


def _shape(word: str) -> int:
    """Bucket of a word's shape: runs of digits by length, others by kind."""
    runs = re.sub(r"[0-9]+", lambda run: f"<{min(len(run.group()), 20)}>", re.sub(r"[^\W\d_]+", "a", word))
    return zlib.crc32(runs[:40].encode("utf-8", "replace")) % SHAPES


def _form(word: str) -> str:
    """What repeated mentions have in common: the digits if there are four or
    more, else the letters and digits in lower case."""
    digits = "".join(c for c in word if "0" <= c <= "9")
    return digits if len(digits) >= 4 and "@" not in word else word.lower()


def _edges(text: str, words: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbouring words, and of each word with its last mention."""
    chain = [(i, i + 1) for i in range(len(words) - 1) if words[i + 1][0] - words[i][1] <= NEAR]
    last: dict[str, int] = {}
    skips = []
    for i, (start, end) in enumerate(words):
        form = _form(text[start:end])
        if len(form) >= 4 and form in last:
            skips.append((last[form], i))
        last[form] = i
    return chain, skips


def _similar_numbers(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs of words from numbers of which one ends with the other's digits.

    Neighbouring words make up one number, so '(988) 555-2485' is similar to
    '+1-988-555-2485'. Each number is paired with the last similar one.
    """
    links: list[tuple[int, int]] = []
    seen: dict[str, dict[str, tuple[int, int]]] = {}
    first = 0
    for i, (start, end) in enumerate(words):
        if not NUMBER.fullmatch(text, start, end):
            first = i + 1
            continue
        if i > first and start - words[i - 1][1] > NEAR:
            first = i
        ways, digits = [], ""
        for k in range(i, first - 1, -1):
            digits = "".join(c for c in text[slice(*words[k])] if c.isdigit()) + digits
            if len(digits) > LONGEST:
                break
            if len(digits) >= FULL or k == first and len(digits) >= TAIL:
                ways.append((digits, k))
        if not ways:
            continue
        known = seen.setdefault(digits[-TAIL:], {})
        equal = [(k, known[way]) for way, k in reversed(ways) if way in known]
        alike = equal or [(k, known[old]) for way, k in ways for old in reversed(known) if way.endswith(old) or old.endswith(way)]
        for k, (old_first, old_last) in alike[:1]:
            links += [(old_last, j) for j in range(k, i + 1)] + [(j, i) for j in range(old_first, old_last)]
        for way, k in ways:
            known.pop(way, None)
            known[way] = (k, i)
    return links


def _led_to(known: np.ndarray, links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Each unknown word that links lead to from a known one, after that one."""
    linked: dict[int, list[int]] = {}
    for a, b in links:
        linked.setdefault(a, []).append(b)
        linked.setdefault(b, []).append(a)
    source = {i: i for i in linked if known[i]}
    reached = list(source)
    for i in reached:
        for j in linked[i]:
            if j not in source:
                source[j] = source[i]
                reached.append(j)
    return [(i, j) for j, i in source.items() if i != j]


def fit_field(docs: DataFrame, text_col: str = "text") -> dict[str, np.ndarray]:
    """Log potentials of the field, estimated piece by piece.

    The pattern spans of all ``docs`` serve as labels. Counts of labels by word
    shape, of labels of neighbours, and of agreement between repeated words are
    summed over the corpus; their number is fixed, whatever its size. A mention
    that no pattern finds doesn't count against its labelled twin.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words, labels = _candidates(text, pattern_spans(text))
                chain, skips = _edges(text, words)
                counts.update((0, _shape(text[a:b]), int(label)) for (a, b), label in zip(words, labels))
                counts.update((1, int(labels[a]), int(labels[b])) for a, b in chain)
                counts.update((2, int(labels[a]), int(labels[b])) for a, b in skips if bool(labels[a]) == bool(labels[b]))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["factor", "x", "y", "n"])

    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    counts = rows.mapInPandas(count, "factor int, x int, y int, n long").groupBy("factor", "x", "y").agg(F.sum("n").alias("n"))
    labels = len(KINDS) + 1
    shape, near, same = np.full((SHAPES, labels), 0.1), np.full((labels, labels), 1.0), np.full((labels, labels), 1.0)
    shape[:, 0] += 5.0
    for row in counts.collect():
        (shape, near, same)[row.factor][row.x, row.y] += row.n
    return {"shape": np.log(shape / shape.sum(1, keepdims=True)), "near": _association(near), "same": _association(same + 20 * np.eye(labels))}


def _association(counts: np.ndarray) -> np.ndarray:
    """How much likelier two labels meet than if they were independent."""
    both = (counts + counts.T) / counts.sum() / 2
    return np.log(both / np.outer(both.sum(1), both.sum(1)))


def label_probabilities(shapes: np.ndarray, edges: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Marginals of each word by loopy sum-product message passing.

    ``shapes`` are log potentials by word and label; ``edges`` are pairs of
    words, and ``potentials`` their log potentials by both labels.
    """
    if not len(edges):
        return _normal(shapes)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.exp(np.concatenate([potentials, potentials.transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), shapes.shape[1]))
    for _ in range(ROUNDS):
        belief = shapes.copy()
        np.add.at(belief, target, messages)
        sent = np.einsum("es,est->et", _normal(belief[source] - messages[back]), pair)
        messages = 0.5 * messages + 0.5 * np.log(sent / sent.sum(1, keepdims=True))
    belief = shapes.copy()
    np.add.at(belief, target, messages)
    return _normal(belief)


def _normal(logs: np.ndarray) -> np.ndarray:
    values = np.exp(logs - logs.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def consistent_spans(text: str, spans: list[tuple[int, int, str]], field: dict[str, np.ndarray]) -> list[tuple[int, int, str]]:
    """Spans that the field adds to the pattern spans; they never overlap."""
    words, labels = _candidates(text, spans)
    if not len(words) or labels.all():
        return []
    chain, skips = _edges(text, words)
    shapes = field["shape"][[_shape(text[a:b]) for a, b in words]].copy()
    known = labels > 0
    shapes[known] = -50.0
    shapes[known, labels[known]] = 0.0
    alike = _led_to(known, _similar_numbers(text, words))
    edges = np.array(chain + skips + alike, np.int64).reshape(-1, 2)
    kinds = np.repeat([0, 1, 2], [len(chain), len(skips), len(alike)])
    found = label_probabilities(shapes, edges, np.stack([field["near"], field["same"], TIED * np.eye(len(KINDS) + 1)])[kinds])
    sure = ~known & (found[:, 1:].max(1) >= SURE)
    added: list[tuple[int, int, str]] = []
    for i in np.flatnonzero(sure):
        (start, end), kind = words[i], KINDS[int(found[i, 1:].argmax())]
        if added and added[-1][2] == kind and i and sure[i - 1] and start - words[i - 1][1] <= NEAR:
            start = added.pop()[0]
        added.append((start, end, kind))
    return added


SPANS = "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"


def personal_data(text: Column, field: dict[str, np.ndarray]) -> Column:
    """``spans, masked`` of whole texts as one struct column.

    ``spans`` lists code-point ranges (end exclusive) by start, then kind;
    ``masked`` is the text with each span replaced by its kind in angle
    brackets, or null for a null text. Texts without personal data, empty and
    null ones have no spans.
    """

    @F.pandas_udf(f"spans {SPANS}, masked string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [_all_spans(text, field) if text and HAS_CANDIDATE.search(text) else [] for text in batch]
            yield pd.DataFrame({"spans": spans, "masked": [mask(t, s) if s else t for t, s in zip(batch, spans)]})

    return find(text)


HAS_CANDIDATE = re.compile("[0-9@]")


def _all_spans(text: str, field: dict[str, np.ndarray]) -> list[dict]:
    base = pattern_spans(text)
    every = [(*span, True) for span in base] + [(*span, False) for span in consistent_spans(text, base, field)]
    every.sort(key=lambda span: (span[0], KINDS.index(span[2])))
    return [dict(zip(("start", "end", "kind", "by_pattern"), span)) for span in every]


def mask(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in spans:
        if span["end"] > done:
            parts += [text[done : max(done, span["start"])], f"<{span['kind']}>"]
            done = span["end"]
    return "".join([*parts, text[done:]])

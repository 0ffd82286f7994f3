"""Toxic passages and documents.

Every word carries the log odds of toxic against clean documents, estimated
from labelled ones with a Dirichlet prior that a word inherits from its
beginning, so unseen inflections of a toxic stem still count.  The words of a
document, less a constant drift, form a row of scores; a linear scan finds all
its maximal-scoring segments.  Chance alone gives longer texts higher maxima,
by an extreme-value law, so segments are judged after taking that into
account, and a document's score is the calibrated odds of its best evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import append_columns, text_of

WORD = re.compile(r"\w+").findall
STEM_LENGTHS = range(2, 7)
WHOLE = "$"  # closes a node that stands for a whole word
REMEMBERED_WORDS = 400_000
# Bounds of one word's log odds and of a document's evidence.
MOST_ODDS, MOST_EVIDENCE = 14.0, 20.0


def nodes(word: str) -> list[str]:
    """The beginnings of a word, shortest first, and the word itself."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)] + [word + WHOLE]


class WordScores(dict):
    """Log odds by word, taken from the longest known beginning."""

    def __init__(self, odds: dict[str, float], drift: float):
        super().__init__()
        self.odds, self.drift = odds, drift

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = (self.odds[n] for n in reversed(nodes(word)) if n in self.odds)
        score = self[word] = next(known, 0.0) - self.drift
        return score


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, end, sum), in order.

    Candidates are kept with the cumulative sums at both ends and a link to the
    last earlier one that begins lower.  A new candidate swallows those behind
    the one it links to while that ends lower than itself.  Links skip what lies
    between, so the time grows in proportion to the scores.
    """
    ups = np.flatnonzero(scores > 0)
    if not len(ups):
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for i in ups.tolist():
        first, low, high = i, float(sums[i]), float(sums[i + 1])
        j = len(found) - 1
        while j >= 0 and found[j][2] >= low:
            j = found[j][4]
        while j >= 0 and found[j][3] < high:
            first, _, low, _, link = found[j]
            del found[j:]
            j = link
        found.append((first, i + 1, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word odds and the calibration of document evidence; its size is bounded
    by the ``most_nodes`` it was fitted with."""

    odds: dict[str, float]
    drift: float = 0.5
    rate: float = 1.0      # decay of the extreme-value law
    slope: float = 1.0     # log odds of toxicity per unit of evidence
    offset: float = -4.0

    def scorer(self) -> WordScores:
        return WordScores(self.odds, self.drift)

    def evidence(self, found: list[tuple[int, int, float]], words: int) -> float:
        """The strongest of the sums of the best 1, 2, ... segments, each less
        what a clean text of that length reaches by chance."""
        best, total = 0.0, 0.0
        for rank, s in enumerate(sorted((s for _, _, s in found), reverse=True), 1):
            total += self.rate * s - math.log(words / rank + 1)
            best = max(best, total)
        return min(best, MOST_EVIDENCE)

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-60.0, min(60.0, self.offset + self.slope * evidence))))


def word_scores(scorer: WordScores, text: str) -> np.ndarray:
    """Scores of the text's words.  Odds are those of a word being present, so
    only its first occurrence scores above the drift."""
    words = WORD(text.lower())
    scores = np.fromiter(map(scorer.__getitem__, words), dtype=np.float64, count=len(words))
    seen = set()
    for i in np.flatnonzero(scores > 0).tolist():
        if words[i] in seen:
            scores[i] = -scorer.drift
        seen.add(words[i])
    return scores


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
        most_nodes: int = 200_000, prior: float = 2.0) -> ToxicityModel:
    """Fits a model on labelled documents (``label`` 1 or 0; others are ignored).

    Odds come from document counts over all rows.  The calibration must see
    words as strange as new texts hold, so a fifth of the rows is scored with
    odds counted without them.
    """
    rows = (labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                    (F.pmod(F.xxhash64(doc_id), F.lit(5)) == 0).cast("int").alias("aside")))

    def count(batches):
        # documents by label and part, for each node
        counts: dict[str, list[int]] = {"": [0, 0, 0, 0]}
        for batch in batches:
            for value, is_toxic, aside in zip(*(c.to_pylist() for c in batch.columns)):
                for node in {n for w in set(WORD(value.lower())) for n in nodes(w)} | {""}:
                    counts.setdefault(node, [0, 0, 0, 0])[2 * aside + is_toxic] += 1
        names = ["node", "clean", "toxic", "clean_aside", "toxic_aside"]
        yield pa.RecordBatch.from_arrays([pa.array(counts), *(pa.array(c, pa.int64()) for c in zip(*counts.values()))], names=names)

    kinds = ["clean", "toxic", "clean_aside", "toxic_aside"]
    table = (rows.mapInArrow(count, "node string, clean long, toxic long, clean_aside long, toxic_aside long")
             .groupBy("node").agg(*[F.sum(k).alias(k) for k in kinds])
             .where(F.expr("clean + toxic + clean_aside + toxic_aside") >= 2)
             .orderBy(F.expr("-(toxic + toxic_aside)"), F.expr("-(clean + clean_aside)"), "node").limit(most_nodes).toArrow())  # merged in a task, not on the driver
    counts = dict(zip(table["node"].to_pylist(), zip(*(table[k].to_pylist() for k in kinds))))
    trial = ToxicityModel(log_odds({n: (c[0], c[1]) for n, c in counts.items()}, prior))
    final = log_odds({n: (c[0] + c[2], c[1] + c[3]) for n, c in counts.items()}, prior)

    def measure(batches):
        scorer = trial.scorer()
        for batch in batches:
            out = []
            for value, is_toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                scores = word_scores(scorer, value)
                out.append((trial.evidence(segments(scores), len(scores)), is_toxic))
            yield pa.RecordBatch.from_arrays([pa.array([round(e, 1) for e, _ in out], pa.float64()), pa.array([t for _, t in out], pa.int32())],
                                             names=["evidence", "label"])

    seen = (rows.where("aside = 1").select("text", "label").mapInArrow(measure, "evidence double, label int")
            .groupBy("evidence", "label").count().collect())
    offset, slope = logistic([(r["evidence"], r["label"], r["count"]) for r in seen])
    return ToxicityModel(final, trial.drift, trial.rate, slope, offset)


def log_odds(counts: dict[str, tuple[int, int]], prior: float) -> dict[str, float]:
    """Log odds of each node against all documents, shrunk towards its stem's."""
    clean, toxic = counts.get("", (0, 0))
    base = (toxic + 0.5) / (clean + toxic + 1.0)
    share = {"": base}
    for node in sorted(counts, key=lambda n: (len(n), n)):
        if node:
            stem = next((s for s in (node[:-1][:n] for n in reversed(STEM_LENGTHS)) if s != node and len(s) < len(node) and s in share), "")
            c, t = counts[node]
            share[node] = (t + prior * share[stem]) / (c + t + prior)
    logit = lambda p: math.log(p / (1.0 - p))
    return {n: max(-MOST_ODDS, min(MOST_ODDS, logit(p) - logit(base))) for n, p in share.items() if n}


def logistic(rows: list[tuple[float, int, int]], ridge: float = 0.05) -> tuple[float, float]:
    """Offset and slope of a one-dimensional logistic regression, with a weak
    pull towards the defaults so that perfectly separated or one-sided labels
    still give finite values."""
    start = np.array([ToxicityModel.offset, ToxicityModel.slope])
    if not rows:
        return float(start[0]), float(start[1])
    x, y, n = np.array(rows, dtype=float).T
    x = np.stack([np.ones_like(x), x])

    def loss(w: np.ndarray) -> float:
        return float((n * np.logaddexp(0.0, np.where(y > 0, -1, 1) * (w @ x))).sum() + ridge / 2 * ((w - start) ** 2).sum())

    at = start
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-(at @ x)))
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + ridge * np.eye(2), x @ (n * (y - p)) - ridge * (at - start))
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
    return float(at[0]), float(max(at[1], 0.1))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability of being toxic in ``output`` (replaced if
    present).  Null and empty texts get the lowest one."""
    docs = docs.drop(output)
    at = docs.columns.index(text)

    def start():
        scorer = model.scorer()

        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for value in batch.column(at).to_pylist():
                scores = word_scores(scorer, text_of(value))
                out.append(model.probability(model.evidence(segments(scores), len(scores))))
            return [out]

        return compute

    return append_columns(docs, [T.StructField(output, T.DoubleType())], start)


def passages(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text",
             least_evidence: float = 3.0) -> DataFrame:
    """Every significant toxic passage: doc_id, first_word, end_word, score and passage.

    A segment is significant if it exceeds what a clean text of that length
    reaches by chance by ``least_evidence``.
    """
    def find(batches):
        scorer = model.scorer()
        for batch in batches:
            out = []
            for key, value in zip(*(c.to_pylist() for c in batch.columns)):
                scores = word_scores(scorer, text_of(value))
                words = list(re.finditer(r"\w+", value)) if value else []
                out += [(key, a, b, s, value[words[a].start():words[b - 1].end()]) for a, b, s in segments(scores)
                        if model.rate * s - math.log(len(scores) + 1) >= least_evidence and b <= len(words)]
            kinds = [batch.column(0).type, pa.int32(), pa.int32(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)],
                                             names=["doc_id", "first_word", "end_word", "score", "passage"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(find, f"doc_id {kind}, first_word int, end_word int, score double, passage string")


def training_rows(docs: DataFrame, labels: DataFrame, chosen: Column, most_rows: int = 10_000,
                  doc_id: str = "doc_id", label: str = "toxic") -> DataFrame:
    """About ``most_rows`` labelled documents that satisfy ``chosen``, by a hash of their id.

    The bound keeps the ids small enough to send to every task, so texts are
    not shuffled to meet their labels.
    """
    named = labels.where(chosen & F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(label).alias("toxic"))
    share = min(1.0, most_rows / max(1, named.count()))
    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < int(share * (1 << 62)))
    return docs.select(F.col(doc_id).alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")

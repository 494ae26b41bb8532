"""Quality grades by ordinal regression on hashed words.

One set of word weights gives each text a value; ordered thresholds on it give
the chance of each grade.  Texts are selected by the chance of reaching a
wanted grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import WordTable, slices, word_hashes
from tessera.sources.tables import read_table

BUCKETS = 1 << 18
TRAINING_ROWS = 6_000
GRADES = 3


def features(texts: list[str | None], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, joined, and their bounds.

    A feature is a hashed word without case and outer punctuation, or the hashed shape of a word.
    """
    ids, bounds, rows = table.lookup([(t or "").split() for t in texts])
    out = [np.unique(rows[np.unique(ids[a:b])]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate([np.zeros(0, np.int64), *out]).astype(np.int64),
            np.concatenate([[0], np.cumsum([len(o) for o in out])]).astype(np.int64))


def _shape(word: str) -> str:
    core = word.strip("\"'.,;:!?()[]{}*#$%&|<>-_=+/\\~`^@")
    case = "upper" if len(core) > 1 and core.isupper() else "digits" if any(map(str.isdigit, core)) else "plain"
    marks = word[len(word.rstrip("".join(set(word) - set(core)))):] if core else word
    return f"\x02{case} {marks[:4]}"


def describe(words: list[str]) -> np.ndarray:
    """Two feature numbers of each word: itself and its shape."""
    plain = [w.strip("\"'.,;:!?()[]{}*#$%&|<>-_=+/\\~`^@").lower().encode() for w in words]
    shapes = [_shape(w).encode() for w in words]
    return np.stack([word_hashes(plain) % np.uint64(BUCKETS), word_hashes(shapes) % np.uint64(BUCKETS)],
                    1).astype(np.int64)


class GradeModel:
    """Shared weights and ordered thresholds: chance of a grade above k is logistic(value - threshold k)."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, the chance of a grade above 0, above 1 and so on."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        value = total[bounds[1:]] - total[bounds[:-1]]
        return 1 / (1 + np.exp(np.clip(self.thresholds - value[:, None], -50, 50)))


def _telling(features: np.ndarray, text: np.ndarray, grades: np.ndarray, least: float) -> np.ndarray:
    """Features whose share of texts differs between lower and higher grades by ``least`` standard errors."""
    counts, found = np.bincount(features, minlength=BUCKETS), np.zeros(BUCKETS, bool)
    share = counts / max(1, len(grades))
    for k in range(int(grades.max(initial=0))):
        high = grades > k
        n, rest = max(1, high.sum()), max(1, (~high).sum())
        up = np.bincount(features, high[text], BUCKETS)
        error = np.sqrt(share * (1 - share) * (1 / n + 1 / rest)) + 1e-12
        found |= np.abs(up / n - (counts - up) / rest) > least * error
    return np.flatnonzero(found & (counts >= 4))


def fit(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, levels: int = GRADES, steps: int = 150, decay: float = 2e-2,
        rate: float = 0.05, least: float = 4.5) -> GradeModel:
    """Maximum likelihood by gradient steps with momentum.

    The model has ``levels`` grades, whether or not all of them occur.  Features that don't tell grades apart (by ``least`` standard errors) weigh nothing.
    """
    used = _telling(features, np.repeat(np.arange(len(grades)), np.diff(bounds)), grades, least)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    text = np.repeat(np.arange(len(grades)), np.diff(bounds))
    column = place[features]
    text, column = text[column >= 0], column[column >= 0]
    k = levels - 1
    target = (grades[:, None] > np.arange(k)).astype(float)
    share = np.clip(target.mean(0), 0.01, 0.99)
    # Gaps between thresholds are exponentials, which keeps them in order.
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(np.diff(-np.log(share / (1 - share))), 0.1))
    x = np.concatenate([np.zeros(len(used)), [first], gaps])
    m, v = np.zeros_like(x), np.zeros_like(x)
    chance = np.array([(grades == g).mean() for g in range(k + 1)])
    weight = (1 / np.maximum(chance, 1e-9) ** 0.5)[grades]
    weight /= weight.mean()
    for step in range(1, steps + 1):
        w, cut = x[:len(used)], x[len(used)] + np.concatenate([[0], np.cumsum(np.exp(x[len(used) + 1:]))])
        value = np.bincount(text, w[column], len(grades))
        p = np.hstack([np.ones((len(grades), 1)), 1 / (1 + np.exp(np.clip(cut - value[:, None], -50, 50))),
                       np.zeros((len(grades), 1))])
        own = np.maximum(p[np.arange(len(grades)), grades] - p[np.arange(len(grades)), grades + 1], 1e-9)
        slope = p * (1 - p)
        up, down = (slope[np.arange(len(grades)), grades + s] * weight / own / len(grades) for s in (0, 1))
        to_cut = np.array([(np.where(grades == g + 1, up, 0) - np.where(grades == g, down, 0)).sum() for g in range(k)])
        tail = np.cumsum(to_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, (down - up)[text], len(used)) + decay * w / 10,
                                   [tail[0]], tail[1:] * np.exp(x[len(used) + 1:])])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = x[:len(used)]
    return GradeModel(weights, x[len(used)] + np.concatenate([[0], np.cumsum(np.exp(x[len(used) + 1:]))]))


def train(graded: DataFrame, most: int = TRAINING_ROWS, levels: int = GRADES) -> GradeModel:
    """Fit on ``doc_id``, ``text`` and ``grade`` (0 is worst, ``levels`` - 1 best) of at most ``most`` rows, chosen by a hash of the id.

    Rows without a text or a grade are left out.  Without any rows, all grades are equally likely.
    """
    rows = (graded.where("text IS NOT NULL AND grade IS NOT NULL")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("text", "grade").toArrow())
    if not rows.num_rows:
        above = np.arange(levels - 1, 0, -1) / levels
        return GradeModel(np.zeros(BUCKETS), np.log((1 - above) / above))
    found, bounds = features(rows.column("text").to_pylist(), WordTable(describe))
    return fit(found, bounds, rows.column("grade").to_numpy().astype(np.int64), levels)


def grade(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` (of grade ``wanted`` or better) and ``kept`` of every row.

    ``kept`` asks for a tail probability of ``least``.  A null text counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        table = WordTable(describe)
        for part in slices(batches):
            above = shared.value.above(*features(part.column("text").to_pylist(), table))
            tail = above[:, wanted - 1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(1)), pa.array(tail),
                                              pa.array(tail >= least)],
                                             ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, expected_grade double, tail_probability double, kept boolean")


def graded_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a grade: 0 toxic, 1 of low quality, 2 good."""
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    chosen = labels.select("doc_id", rating.alias("grade")).where("grade IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def grade_documents(spark, folder: str) -> DataFrame:
    """Expected grade of every text of ``documents``, learned from ``labels``; kept are those likely good."""
    docs = read_table(spark, folder, "documents")
    return grade(docs, train(graded_labels(docs, read_table(spark, folder, "labels"))), wanted=2)

"""Document quality learnt from preferences: a Bradley-Terry model over how texts are written.

Features describe form, not content: how often each kind of character follows
each other kind, and how often a word repeats the one before. Pairs of a good
and a bad document give preferences; logistic loss on their feature differences
gives weights, and the weighted sum of a document's features is its strength.
The threshold is the quantile of strengths at the share of bad documents. Every
labelled document takes part in pairs and in the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import lists
from shoplake.llm.words import add_columns, free_name, prepare, read_documents, word_hashes, utf8
from shoplake.session import cut_lineage

#: Labelled documents, about, among which pairs are made: a few MB of features.
GROUP = 2_000
#: Documents of the rarer label in each group, about; the same ones meet several groups where there are fewer.
RARER = 50
#: Values around the threshold are searched within this share of all strengths.
SHARE = 1e-4

_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "'\"-", "!?", "|", "()[]{}<>", "#$%&*@^~", ":;/\\_=+`")
_KIND = np.zeros(256, np.uint8)
for _number, _group in enumerate(_GROUPS, 2):
    _KIND[list(_group.encode())] = _number
_KIND[128:] = 1  # bytes of other letters; 0 is for control characters
_KINDS = len(_GROUPS) + 2
N_FEATURES = _KINDS * _KINDS + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of N_FEATURES for each text: square roots of shares, all 0 for an empty text."""
    data, offsets = utf8(texts)
    size, n = np.diff(offsets), len(texts)
    kind = _KIND[data].astype(np.intp)
    follows = np.repeat(np.arange(n) * _KINDS**2, size)[1:] + kind[:-1] * _KINDS + kind[1:]
    inner = np.ones(len(data), bool)
    inner[offsets[:-1][size > 0]] = False  # a text's first character follows none
    found = np.zeros((n, N_FEATURES), np.float32)
    found[:, :-1] = np.bincount(follows[inner[1:]], minlength=n * _KINDS**2).reshape(n, -1) / np.maximum(size - 1, 1)[:, None]
    words, first = word_hashes(texts, lower=True)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]]))])
    many = np.diff(first)
    begins = np.minimum(first[:-1] + 1, first[1:])
    found[:, -1] = (again[first[1:]] - again[begins]) / np.maximum(many - 1, 1)
    return np.sqrt(found)


@dataclass
class QualityModel:
    """Weights of the features, and the strength at which documents count as good."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 lies at the threshold."""
        return 1 / (1 + np.exp(self.threshold - text_features(texts).astype(float) @ self.weights))


def preferences(features: np.ndarray, good: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How far a good document is ahead of a bad one in each feature, for pairs that hold every document at least once."""
    ranked = np.argsort(order, kind="stable")
    better, worse = ranked[good[ranked]], ranked[~good[ranked]]
    pairs = max(len(better), len(worse)) if len(better) and len(worse) else 0
    return features[np.resize(better, pairs)] - features[np.resize(worse, pairs)]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _pairs_of_group(group: pa.Table) -> pa.Table:
    ahead = preferences(_matrix(group["features"]), group["good"].to_numpy(), group["order"].to_numpy())
    return pa.table({"ahead": lists(list(ahead), np.float32)})


def all_preferences(told: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """ahead: the feature differences of pairs that hold every row of `told` (id, good, features)."""
    groups = max(1, (n_good + n_bad) // GROUP)
    copies = min(groups, max(1, round(RARER * groups / min(n_good, n_bad))))
    order = F.xxhash64("id", "features")
    meets = F.when(F.col("good") == F.lit(n_good <= n_bad), F.lit(copies)).otherwise(F.lit(1))
    spread = told.select("good", "features", order.alias("order"), F.explode(F.sequence(F.lit(0), meets - 1)).alias("copy"))
    placed = spread.withColumn("group", F.pmod(F.col("order") + F.col("copy"), F.lit(groups))).drop("copy")
    return placed.groupBy("group").applyInArrow(_pairs_of_group, "ahead array<float>")


def _summed(pairs: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and bend of the logistic loss over all pairs; each task returns one row of sums."""
    def sums(batches):
        slope, bend = np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            ahead = _matrix(batch["ahead"]).astype(float)
            lost = 1 / (1 + np.exp(np.clip(ahead @ weights, -50, 50)))
            slope += ahead.T @ lost
            bend += (ahead * (lost * (1 - lost))[:, None]).T @ ahead
        yield pa.record_batch({"at": pa.array(np.arange(N_FEATURES), pa.int32()), "sums": lists(list(np.column_stack([slope, bend])), np.float64)})

    parts = pairs.mapInArrow(sums, "at int, sums array<double>").select("at", F.posexplode("sums").alias("column", "value"))
    total = parts.groupBy("at", "column").agg(F.sum("value").alias("value")).toArrow().sort_by([("at", "ascending"), ("column", "ascending")])
    found = total["value"].to_numpy().reshape(N_FEATURES, N_FEATURES + 1)
    return found[:, 0], found[:, 1:]


def fit_weights(pairs: DataFrame, ridge: float = 1 / 40_000) -> np.ndarray:
    """Weights by Newton's method on the logistic loss of all pairs; `ridge` is the penalty a pair."""
    weights, ridge = np.zeros(N_FEATURES), ridge * pairs.count()
    for _ in range(12):
        slope, bend = _summed(pairs, weights)
        step = np.linalg.solve(bend + ridge * np.eye(N_FEATURES), slope - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def middle_at(values: DataFrame, rank: int, n: int) -> float:
    """The mean of the values with ranks `rank` and `rank` + 1 (from 1) of the `n` values in the column `value`."""
    near = [min(1.0, max(0.0, rank / n + way * SHARE)) for way in (-1, 1)]
    low, high = values.agg(F.percentile_approx("value", near, int(4 / SHARE))).first()[0]
    before = values.where(F.col("value") < low).count()
    # Equal texts have equal values, so these are counted and not listed one by one.
    inside = values.where(F.col("value").between(low, high)).groupBy("value").count().orderBy("value").toArrow()
    ends = before + np.cumsum(inside["count"].to_numpy())
    at = np.searchsorted(ends, [rank, min(rank + 1, n)])
    return float(inside["value"].to_numpy()[at].mean())


def fit_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit to all documents that `labels` marks as good (1) or bad (0).

    Labels that are null or name no document do not count. Without a pair of a
    good and a bad document every text scores 0.5.
    """
    prepare(documents.sparkSession)
    marks = labels.where(F.col(f"`{id}`").isNotNull()).select(F.col(f"`{id}`").alias("id"), (F.col(f"`{label}`") == 1).alias("good")).dropna()
    texts = documents.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    features = add_columns(texts, {"features": "array<float>"}, lambda x: (lists(list(text_features(x)), np.float32),), ["text"])
    # Labels grow with the documents, so both are shuffled; features are far smaller than texts.
    told = cut_lineage(features.select("id", "features").join(marks.hint("merge"), "id").select("id", "good", "features"), "labelled-features")
    n, n_good = told.agg(F.count(F.lit(1)), F.count_if("good")).first()
    if n_good in (0, n):
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    weights = fit_weights(cut_lineage(all_preferences(told, n_good, n - n_good), "preferences"))
    strengths = add_columns(told.select("features"), {"value": "double"}, lambda x: (pa.array(_matrix(x).astype(float) @ weights),), ["features"])
    return QualityModel(weights, middle_at(cut_lineage(strengths.select("value"), "strengths"), n - n_good, n))


def score_quality(frame: DataFrame, model: QualityModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Append each text's score from 0 to 1; null counts as an empty text."""
    return add_columns(frame, {score: "double"}, lambda x: (pa.array(model.scores(x)),), [text])


def keep_good(frame: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows whose text scores 0.5 or more."""
    score = free_name(frame, "_quality")
    return score_quality(frame, model, text, score).where(F.col(score) >= 0.5).select(*(F.col(f"`{c}`") for c in frame.columns))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the ids is held out of the fit, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, folder).select("doc_id", "text")
    model = fit_quality(documents, read_documents(spark, folder, "labels").where(~held_out))
    scored = score_quality(documents, model, score="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

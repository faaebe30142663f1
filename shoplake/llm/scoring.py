"""Log-bilinear language model: trained with noise-contrastive estimation, scored with exact normalisation.

The vector of a context is the sum of one vector for each of the two tokens
before, and its product with an output vector is a choice's strength. A token is
chosen in two steps. The first is among classes: the most frequent words, the end
of a text, and groups of the other words by their last two bytes. The second is
among the members of a group: words with vectors of their own, whose number
grows with the training text, and one member for all rarer words. These share its
probability by their smoothed counts, so every probability is that of a token,
known or not.

Counts of rarer words stay in a distributed table and are joined to the tokens
that need them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import lists
from shoplake.llm.words import extended, lowered, packed, prepare, read_documents, span_hashes, split_words, unpacked, utf8
from shoplake.session import cut_lineage

#: Words that are classes of their own, groups of other words, and length of the vectors.
OWN_WORDS, ENDINGS, WIDTH = 768, 255, 32
CLASSES = OWN_WORDS + ENDINGS + 1
END, START = CLASSES - 1, CLASSES
#: Members of groups with vectors of their own: so many times the cube root of the training tokens (150 bytes each).
MEMBERS = 64
#: Frequent words whose counts every task gets (16 bytes each); all members in any case.
FREQUENT = 1 << 17
#: Models trained side by side and then averaged: up to TRAINERS, and beyond that one for so many tokens.
TRAINERS, TRAINER_TOKENS = 256, 500_000_000
BATCH, NOISE, RATE = 1024, 64, 0.2
#: Noise words for each token when its group's members are told apart.
INNER_NOISE = 4
SMOOTHING = 0.1
# Strengths computed at once when members of a group are scored.
_INNER_CELLS = 1 << 17


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of every lower-cased word, and for each text the number of its first word."""
    data, offsets = utf8(texts)
    data = lowered(data)
    starts, ends, first = split_words(data, offsets)
    ending = (data[ends - 1].astype(np.int64) * 31 + np.where(ends - starts > 1, data[ends - 2], 0)) % ENDINGS
    return span_hashes(data, starts, ends).view(np.int64), ending, first


def _sequence(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, each as two START, its words' classes and END; the places of words and of ENDs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(classes)) + 3 * text + 2
    ends = first[1:] + 3 * np.arange(len(first) - 1) + 2
    row = np.full(len(classes) + 3 * (len(first) - 1), START)
    row[at], row[ends] = classes, END
    return row, at, ends


@dataclass
class Vocabulary:
    """Counts of the training texts that tasks need: of frequent words, and of groups."""

    hashes: np.ndarray  # of frequent words, sorted
    counts: np.ndarray
    own: np.ndarray  # their class, or -1 for those in a group
    member: np.ndarray  # their number among all members, or -1 for classes and rarer words
    first: np.ndarray  # number of each group's first member, which stands for its rarer words; their total at the end
    inner: np.ndarray  # smoothed number of tokens of each member, one unknown word included among the rarer ones
    tokens: int
    distinct: int
    texts: int

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count (0 if not frequent), class and member of each word; the member means nothing for words that are classes."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), OWN_WORDS + ending, self.first[ending]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        own, member = np.where(found, self.own[at], -1), np.where(found, self.member[at], -1)
        return np.where(found, self.counts[at], 0), np.where(own >= 0, own, OWN_WORDS + ending), np.where(member >= 0, member, self.first[ending])


def count_words(documents: DataFrame) -> DataFrame:
    """hash, ending, n: how often the texts (column text) use each word; batches are counted before the shuffle."""

    def run(batches):
        for batch in batches:
            hashes, ending, _ = _words(batch.column(0))
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(ending[at].astype(np.int16)), pa.array(n)], names=["hash", "ending", "n"])

    counted = documents.select("text").mapInArrow(run, "hash long, ending short, n long")
    return counted.groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Fetch what tasks need of the word counts: those of frequent words and one total for each ending."""
    rest, total, distinct = np.full(ENDINGS, SMOOTHING), texts, int(texts > 0)
    for e, tokens, words in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        rest[e] += tokens + SMOOTHING * words
        total, distinct = total + tokens, distinct + words
    named = OWN_WORDS + round(MEMBERS * total ** (1 / 3))
    top = counts.orderBy(F.desc("n"), "hash").limit(max(FREQUENT, named)).select("hash", "ending", "n").toArrow()
    hashes, ending, n = (top[c].to_numpy() for c in ("hash", "ending", "n"))
    ranked = np.lexsort((hashes, -n))
    own, member = np.full(len(n), -1), np.full(len(n), -1)
    own[ranked[:OWN_WORDS]] = np.arange(min(OWN_WORDS, len(n)))
    np.subtract.at(rest, ending[ranked[:named]], n[ranked[:named]] + SMOOTHING)
    inside = ranked[OWN_WORDS:named]
    inside = inside[np.argsort(ending[inside], kind="stable")]
    member[inside] = np.arange(len(inside)) + ending[inside] + 1  # after the first member of each group up to its own
    first = np.searchsorted(ending[inside], np.arange(ENDINGS + 1)) + np.arange(ENDINGS + 1)
    inner = np.empty(first[-1])
    inner[first[:-1]], inner[member[inside]] = np.maximum(rest, SMOOTHING), n[inside] + SMOOTHING
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], own[order], member[order], first, inner, int(total), int(distinct), texts)


def class_shares(vocabulary: Vocabulary) -> np.ndarray:
    """Share of each class in the training tokens, smoothed."""
    shares = np.full(CLASSES, SMOOTHING)
    own = vocabulary.own >= 0
    shares[vocabulary.own[own]] += vocabulary.counts[own]
    shares[OWN_WORDS:END] += np.add.reduceat(vocabulary.inner, vocabulary.first[:-1])
    shares[END] += vocabulary.texts
    return shares / shares.sum()


@dataclass
class LogBilinear:
    """Vectors of the last token and the one before (START included); output vectors and biases of classes and of members."""

    last: np.ndarray
    before: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray

    @staticmethod
    def fresh(shares: np.ndarray, inner: np.ndarray, seed: int = 5) -> LogBilinear:
        """The start of training: every choice about as likely as its share."""
        draw = np.random.default_rng(seed)
        small = lambda n: draw.normal(0, 0.1, (n, WIDTH)).astype(np.float32)
        return LogBilinear(small(CLASSES + 1), small(CLASSES + 1), small(CLASSES), np.log(shares).astype(np.float32), small(len(inner)), np.log(inner).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.last, self.before, self.output, self.bias, self.inner, self.inner_bias)])

    @staticmethod
    def of(flat: np.ndarray) -> LogBilinear:
        a, b = (CLASSES + 1) * WIDTH, CLASSES * WIDTH
        c = 2 * a + b + CLASSES
        last, before, output, bias, inner, inner_bias = np.split(flat.astype(np.float32), [a, 2 * a, 2 * a + b, c, c + (len(flat) - c) // (WIDTH + 1) * WIDTH])
        return LogBilinear(last.reshape(-1, WIDTH), before.reshape(-1, WIDTH), output.reshape(-1, WIDTH), bias, inner.reshape(-1, WIDTH), inner_bias)

    def log_inner(self, first: np.ndarray, group: np.ndarray, member: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-probability of each member within its group, given the two tokens before it."""
        # Each group and context is normalised once, however many tokens have it.
        contexts, which = np.unique((group * (CLASSES + 1) + last) * (CLASSES + 1) + before, return_inverse=True)
        pair, norm = contexts % (CLASSES + 1) ** 2, np.empty(len(contexts), np.float32)
        vectors = self.last[pair // (CLASSES + 1)] + self.before[pair % (CLASSES + 1)]
        bounds = np.searchsorted(contexts, np.arange(len(first)) * (CLASSES + 1) ** 2)
        for g in range(len(first) - 1):
            a, b = first[g], first[g + 1]
            step = max(1, _INNER_CELLS // (b - a))
            for i in range(bounds[g], bounds[g + 1], step):
                part = slice(i, min(i + step, bounds[g + 1]))
                strength = vectors[part] @ self.inner[a:b].T
                strength += self.inner_bias[a:b]
                high = strength.max(axis=1)
                strength -= high[:, None]
                norm[part] = np.log(np.exp(strength, out=strength).sum(axis=1)) + high
        return np.einsum("ij,ij->i", vectors[which], self.inner[member]) + self.inner_bias[member] - norm[which]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strength of each class after each last token and each token before; log-normaliser of each pair of these."""
        near, far = self.last @ self.output.T + self.bias, self.before @ self.output.T
        # exp(near + far) summed over classes is itself a matrix product.
        high, low = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.exp(near - high) @ np.exp(far - low).T
        return near, far, np.log(np.maximum(total, 1e-30)) + high + low.T


class Trainer:
    """One model in training: noise-contrastive estimation with steps scaled by past slopes."""

    def __init__(self, model: LogBilinear, shares: np.ndarray, first: np.ndarray, inner: np.ndarray):
        self.first = first
        group = np.repeat(np.arange(len(first) - 1), np.diff(first))
        within = inner / np.add.reduceat(inner, first[:-1])[group]
        self.log_inner_noise, self.inner_edges = np.log(INNER_NOISE * within).astype(np.float32), np.cumsum(within)
        self.model, self.log_noise = model, np.log(NOISE * shares).astype(np.float32)
        self.edges, self.draw = np.cumsum(shares), np.random.default_rng(9)
        self.past = {k: np.full(len(getattr(model, k)), 1e-3, np.float32) for k in ("last", "before", "output", "bias", "inner", "inner_bias")}

    def _step(self, rows: np.ndarray, **slopes: np.ndarray) -> None:
        """Move these rows of the named parts of the model along their slopes; those of a repeated row add up."""
        order = np.argsort(rows.astype(np.uint16) if len(self.log_inner_noise) < 1 << 16 else rows, kind="stable")  # 16 bits sort faster
        rows = rows[order]
        cut = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows = rows[cut]
        for name, slope in slopes.items():
            total, past = np.add.reduceat(slope[order], cut, axis=0), self.past[name]
            past[rows] += total * total if total.ndim == 1 else np.einsum("ij,ij->i", total, total) / WIDTH
            rate = RATE / np.sqrt(past[rows])
            getattr(self.model, name)[rows] += total * (rate if total.ndim == 1 else rate[:, None])

    def _learn_inner(self, member: np.ndarray, group: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Tell members from others drawn from their groups' shares; returns the slopes of the contexts."""
        m, first = self.model, self.first
        start = np.where(first[group] > 0, self.inner_edges[first[group] - 1], 0)
        drawn = start[:, None] + self.draw.random((len(member), INNER_NOISE)) * (self.inner_edges[first[group + 1] - 1] - start)[:, None]
        noise = np.clip(np.searchsorted(self.inner_edges, drawn), first[group][:, None], first[group + 1][:, None] - 1)
        rows = np.concatenate([member[:, None], noise], axis=1)
        vectors = m.inner[rows]
        strength = np.einsum("ij,ikj->ik", context, vectors) + m.inner_bias[rows] - self.log_inner_noise[rows]
        missed = -1 / (1 + np.exp(-strength))
        missed[:, 0] += 1
        slope = np.einsum("ik,ikj->ij", missed, vectors)
        self._step(rows.ravel(), inner=(missed[:, :, None] * context[:, None]).reshape(-1, WIDTH), inner_bias=missed.ravel())
        return slope

    def learn(self, token: np.ndarray, last: np.ndarray, before: np.ndarray, member: np.ndarray) -> None:
        """Tell each token from noise drawn from the class shares, given the two tokens before it; then members of groups."""
        m = self.model
        noise = np.minimum(np.searchsorted(self.edges, self.draw.random(NOISE)), CLASSES - 1)
        context, true, false = m.last[last] + m.before[before], m.output[token], m.output[noise]
        missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, true) + m.bias[token] - self.log_noise[token]))
        taken = -1 / (1 + np.exp(-(context @ false.T + (m.bias[noise] - self.log_noise[noise]))))
        slope = missed[:, None] * true + taken @ false
        grouped = np.flatnonzero((token >= OWN_WORDS) & (token < END))
        if len(grouped):
            slope[grouped] += self._learn_inner(member[grouped], token[grouped] - OWN_WORDS, context[grouped])
        self._step(np.append(token, noise), output=np.concatenate([missed[:, None] * context, taken.T @ context]), bias=np.append(missed, taken.sum(axis=0)))
        self._step(last, last=slope)
        self._step(before, before=slope)


def train(documents: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """One pass over all texts: each task trains on its own, then models are averaged by their tokens."""
    shares, pieces = class_shares(vocabulary), 512
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)

    def run(batches):
        words = sent.value
        trainer, seen = Trainer(LogBilinear.fresh(shares, words.inner), shares, words.first, words.inner), 0
        for batch in batches:
            hashes, ending, first = _words(batch.column(0))
            _, kinds, member = words.look_up(hashes, ending)
            row, at, ends = _sequence(kinds, first)
            places, members = np.sort(np.append(at, ends)), np.zeros(len(row), np.int64)
            members[at] = member
            with np.errstate(over="ignore"):  # where exp is infinite, its inverse is the right 0
                for i in range(0, len(places), BATCH):
                    p = places[i : i + BATCH]
                    trainer.learn(row[p], row[p - 1], row[p - 2], members[p])
            seen += len(places)
        if seen:
            parts = np.array_split(trainer.model.flat().astype(float) * seen, pieces)
            yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array([float(seen)] * pieces), lists(parts, np.float64)], names=["piece", "seen", "weights"])

    def average(rows: pa.Table) -> pa.Table:
        total = np.sum([x.as_py() for x in rows["weights"]], axis=0) / sum(rows["seen"].to_pylist())
        return pa.table({"piece": rows["piece"][:1], "weights": lists([total], np.float64)})

    trainers = max(TRAINERS, vocabulary.tokens // TRAINER_TOKENS)
    trained = documents.select("text").coalesce(trainers).mapInArrow(run, "piece int, seen double, weights array<double>")
    found = trained.groupBy("piece").applyInArrow(average, "piece int, weights array<double>").orderBy("piece").collect()
    return LogBilinear.of(np.concatenate([x.weights for x in found])) if found else LogBilinear.fresh(shares, vocabulary.inner)


def fit(training: DataFrame) -> tuple[DataFrame, Vocabulary, LogBilinear]:
    """Word counts of the texts (column text), what tasks need of them, and the trained model."""
    counts = cut_lineage(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts, training.count())
    return counts, vocabulary, train(training, vocabulary)


def score_texts(frame: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Learn from the texts of `training` and score those of `frame`.

    Appended columns: n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by smoothed word
    shares alone) and score (that of the model). Null counts as an empty text,
    which is one end. Without training texts every token is unknown.
    """
    prepare(frame.sparkSession)
    counts, vocabulary, model = fit(training.select(F.col(f"`{text}`").alias("text")))
    sent = frame.sparkSession.sparkContext.broadcast((vocabulary, model, *model.tables()))
    kept = [c for c in frame.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    source = frame.select(packed(kept), F.col(f"`{text}`").alias("text"))
    fields = {"_tokens": "long", "_known": "long", "_base": "double", "_score": "double", "_rare": "array<long>"}
    schema = extended(source, ["_given"], fields)

    def run(batches):
        vocabulary, model, near, far, norm = sent.value
        end_known, log_end = int(vocabulary.texts > 0), np.log10(vocabulary.texts + SMOOTHING)
        log_rest = np.log10(vocabulary.inner[vocabulary.first[:-1]])
        for batch in batches:
            hashes, ending, first = _words(batch.column(1))
            n, kinds, member = vocabulary.look_up(hashes, ending)
            row, at, ends = _sequence(kinds, first)
            share = np.zeros(len(row))
            places = np.sort(np.append(at, ends))
            a, b, c = row[places], row[places - 1], row[places - 2]
            share[places] = (near[b, a] + far[c, a] - norm[b, c]) / np.log(10)
            rare = n == 0
            count = np.where(rare, 0, np.log10(n + SMOOTHING))
            grouped = np.flatnonzero(kinds >= OWN_WORDS)
            place, group = at[grouped], ending[grouped]
            rarer = member[grouped] == vocabulary.first[group]
            share[place] += model.log_inner(vocabulary.first, group, member[grouped], row[place - 1], row[place - 2]) / np.log(10)
            share[place] += np.where(rarer, count[grouped] - log_rest[group], 0)
            inside = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
            whole = np.diff(np.concatenate([[0], np.cumsum(share)])[np.append(0, ends + 1)])
            unknown = hashes[rare]
            missing = np.concatenate([[0], np.cumsum(rare)])[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first) + 1), pa.array(inside(~rare) + end_known), pa.array(inside(count) + log_end), pa.array(whole), lists([unknown[i:j] for i, j in zip(missing[:-1], missing[1:])], np.int64)],
                names=schema.names,
            )

    scored = cut_lineage(source.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("_row", F.explode("_rare").alias("hash")).join(counts.select("hash", "n"), "hash", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("_more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("_logs"))
    logs, all_ = F.coalesce("_logs", F.lit(0.0)), vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    return scored.drop("_rare").join(rare, "_row", "left").select(
        *unpacked(kept),
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + logs - F.col("_tokens") * F.lit(float(np.log10(all_)))).alias("base_score"),
        (F.col("_score") + logs).alias("score"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out of training, to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read_documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(documents, documents.where(~held_out))

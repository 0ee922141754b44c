"""Quality classifier trained on weak labels.

Simple labellers look for one sign of a poor or abusive text each, or for ordinary prose, and people's notes in a label table count as another
labeller. How far each can be trusted isn't given: expectation-maximisation estimates it from where they
overlap, over all documents at once. The labels that follow train a linear scorer over hashed words and word
parts, which then judges every document, also where no labeller spoke.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.words import _LOW_BYTES, Words, chunks, mix, words

#: Documents that train the scorer, about; the labels' accuracies come from all documents.
TRAINING_DOCUMENTS = 5_000
#: Documents without a note train the scorer by what the labellers say. The more notes there are, the fewer of them it
#: takes: from this many notes on a tenth of the sample, without notes all of it.
MANY_NOTES = 1_000
#: How often a labeller is taken to be right until overlaps say otherwise. At 0.9, a lone sign of a rare kind of bad text is a toss-up.
TRUST = 0.95
_BITS = 17
_PASSES, _RATE = 40, 60.0
_TEXTS = 256  # read at once in training

#: Insults in lower case, in two groups that count as two labellers.
INSULTS = (("idiot", "moron", "clown", "loser", "scum"), ("trash", "pathetic", "worthless", "disgusting", "stupid"))

#: What is judged, and the labellers that speak to it; the last of each are the notes in the label table.
ASPECTS = {"poor": ["signs", "capitals", "repetition", "bars", "prose", "noted_poor"], "abusive": ["names", "scorn", "civil", "noted_abusive"]}

_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(65, 91), *range(97, 123)]] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_SIGN = np.zeros(256, np.int64)
_SIGN[[ord(c) for c in "!#$%&*"]] = 1
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_APART = np.array([not (48 <= i <= 57 or 97 <= i <= 122 or i > 127) for i in range(256)])


def _between(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(table[data])])
    return total[bounds[1:]] - total[bounds[:-1]]


def _votes(texts: pa.Array) -> dict[str, np.ndarray]:
    """1 where a labeller finds its sign of a bad text, 0 where one finds a good text, -1 where it has nothing to say."""
    found = words(texts)
    n = np.maximum(found.counts(), 1)
    h = found.hashes(11)
    letters = np.maximum(_between(_LETTER, found.data, found.bounds), 1)
    again = np.concatenate([[False], (h[1:] == h[:-1]) & (found.row[1:] == found.row[:-1])]) if len(h) else np.zeros(0, bool)
    bar = (found.ends - found.starts == 1) & (np.append(found.data, 0)[found.starts] == ord("|"))
    count = lambda flags: np.bincount(found.row[flags], minlength=len(texts))
    shares = {
        "signs": _between(_SIGN, found.data, found.bounds) / n / 0.5,
        "capitals": _between(_CAPITAL, found.data, found.bounds) / letters / 0.4,
        "repetition": count(again) / n / 0.3,
        "bars": count(bar) / n / 0.2,
    }
    votes = {k: v > 1 for k, v in shares.items()}
    parts = words(texts, _APART, _PLAIN)
    h = parts.hashes(11)
    for name, group in zip(("names", "scorn"), INSULTS):
        known = words(pa.array(group)).hashes(11)
        votes[name] = np.bincount(parts.row[np.isin(h, known)], minlength=len(texts)) > 0
    good = {"prose": np.max(list(shares.values()), axis=0) < 0.5, "civil": ~(votes["names"] | votes["scorn"])}
    return {k: np.where(v, 0 if k in good else 1, -1).astype(np.int8) for k, v in (votes | good).items()}


def label_votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and a column for each labeller: 1 for a poor or abusive text, 0 for a good one, -1 for no vote."""
    signs = [n for names in ASPECTS.values() for n in names[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            votes = _votes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(votes[n]) for n in signs)], ["doc_id", *signs])

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{n} byte" for n in signs))
    notes = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (1 - F.min("quality")).cast("byte").alias("noted_poor"), F.max("toxic").cast("byte").alias("noted_abusive"))
    return found.join(notes, "doc_id", "left").fillna(-1, ["noted_poor", "noted_abusive"])


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy of each labeller, and the chance that each pattern of votes means a bad text.

    ``patterns`` has a row for each combination of votes that occurs (1, 0 or -1 for none), ``counts`` how often.
    A labeller is right in ``accuracy`` of the cases where it votes, whatever the others say. Only documents with
    several votes tell how far to trust one. The estimates start at ``TRUST`` and are drawn towards it as
    if ten documents had said so.
    """
    accuracy, bad = np.full(patterns.shape[1], TRUST), 0.2
    posterior = np.full(len(patterns), bad)
    for _ in range(rounds):
        odds = np.log(accuracy / (1 - accuracy))
        score = ((patterns == 1) * odds - (patterns == 0) * odds).sum(axis=1) + np.log(bad / (1 - bad))
        posterior = 1 / (1 + np.exp(-score))
        right = np.where(patterns == 1, posterior[:, None], 1 - posterior[:, None])
        voted = (patterns >= 0) * (counts * ((patterns >= 0).sum(axis=1) > 1))[:, None]
        accuracy = np.clip(((right * voted).sum(axis=0) + 10 * TRUST) / (voted.sum(axis=0) + 10), 0.5, 0.999)
        heard = counts * (patterns >= 0).any(axis=1)
        bad = np.clip(((posterior * heard).sum() + 2) / (heard.sum() + 10), 0.001, 0.999)
    return accuracy, posterior


def _features(found: Words) -> np.ndarray:
    """Four hashed features of each word: the whole, its first six bytes, its last three, and whether it repeats the word before."""
    padded = np.concatenate([np.zeros(8, np.uint8), found.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    size = found.ends - found.starts
    first = eight[found.starts + 8] & _LOW_BYTES[np.minimum(size, 6)]
    last = eight[found.ends + 5] & _LOW_BYTES[3]
    h = found.hashes(13)
    again = np.concatenate([np.zeros(1, bool), h[1:] == h[:-1]])[: len(h)].astype(np.uint64)
    hashed = np.stack([h, mix(first ^ np.uint64(1 << 62)), mix(last ^ np.uint64(1 << 63)), mix(again + np.uint64(1))])
    return (hashed >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Scorer:
    """Weights of the hashed features and a constant, for each aspect."""

    weights: np.ndarray
    constant: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is bad, a row for each aspect. A text without words has the constant's."""
        found = words(texts)
        n = np.sqrt(np.maximum(found.counts(), 1))
        f = _features(found)
        score = [np.bincount(found.row, w[f].sum(axis=0), minlength=len(n)) / n + c for w, c in zip(self.weights, self.constant)]
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit(texts: pa.Array, targets: np.ndarray) -> Scorer:
    """Logistic regression of each row of ``targets`` (NaN for unknown) on counts of hashed features.

    Steps are scaled by how unevenly a feature falls to good and bad texts of the sample, so that the many words
    of a single text can't learn it by heart. The result is the mean over the later half of the passes: uncertain
    labels keep pulling both ways, and where the last pass ends is chance.
    """
    scorer = Scorer(np.zeros((len(targets), 1 << _BITS)), np.zeros(len(targets)))
    row, name, value = [], [], []
    for at in range(0, len(texts), _TEXTS):
        found = words(texts.slice(at, _TEXTS))
        cell, count = np.unique(found.row * (1 << _BITS) + _features(found), return_counts=True)
        row.append((cell >> _BITS) + at)
        name.append(cell & ((1 << _BITS) - 1))
        value.append(count / np.sqrt(np.maximum(found.counts(), 1))[cell >> _BITS])
    row, name, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (row, name, value))
    names, name, texts_with = np.unique(name, return_inverse=True, return_counts=True)
    use = texts_with[name] > 2  # what two texts hold says nothing about a third
    row, name, value = row[use], name[use], value[use]
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    draw = np.random.default_rng(0)
    for a, target in enumerate(targets):
        known = np.flatnonzero(~np.isnan(target))
        if not len(known):
            continue
        counted, chance = ~np.isnan(target)[row], np.nan_to_num(target)[row]
        bad, all_ = np.bincount(name, chance, len(names)), np.bincount(name, counted, len(names))
        uneven = np.log((bad + 1) / (all_ * target[known].mean() + 1)) ** 2
        weights, constant = np.zeros(len(names)), 0.0
        mean, mean_constant = np.zeros(len(names)), 0.0
        for turn in range(_PASSES):
            rate = _RATE / (1 + turn / 10)
            for some in np.array_split(draw.permutation(known), len(known) // 256 + 1):
                size = first[some + 1] - first[some]
                at = np.repeat(first[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
                which = np.repeat(np.arange(len(some)), size)
                score = np.bincount(which, weights[name[at]] * value[at], len(some)) + constant
                error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target[some]) / max(1, len(some))
                weights -= rate * np.bincount(name[at], error[which] * value[at], len(names)) * uneven
                constant -= rate * error.sum()
            if turn >= _PASSES // 2:
                mean += weights / (_PASSES - _PASSES // 2)
                mean_constant += constant / (_PASSES - _PASSES // 2)
        scorer.weights[a, names], scorer.constant[a] = mean, mean_constant
    return scorer


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> Scorer:
    """Estimate the labellers over all of ``docs`` and fit the scorer on about ``size`` documents with a vote.

    The driver gets the counts of vote patterns (at most 3 to the number of labellers) and the sample.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    names = [n for group in ASPECTS.values() for n in group]
    votes = label_votes(docs, labels)
    patterns = votes.groupBy(names).count().toPandas()
    posterior = {}
    for aspect, group in ASPECTS.items():
        one = patterns.groupby(group)["count"].sum().reset_index()
        values = one[group].to_numpy()
        chance = estimate(values, one["count"].to_numpy())[1]
        posterior[aspect] = {tuple(v): c if max(v) >= 0 else np.nan for v, c in zip(values.tolist(), chance)}
    # notes are the surest labels, so documents with notes come first, but they never crowd out all others
    has_note = (patterns[["noted_poor", "noted_abusive"]] >= 0).any(axis=1)
    n_noted, n_other = int(patterns["count"][has_note].sum()), int(patterns["count"][~has_note].sum())
    others = size * (1 - 0.9 * min(1.0, n_noted / MANY_NOTES))
    noted = labels.where("quality is not null or toxic is not null").select(F.col("doc_id").cast("long")).distinct()
    drawn = lambda wanted, of: F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(min(1.0, wanted / max(1, of)) * 1_000_003)
    sample = docs.where(drawn(size - others, n_noted)).join(noted, "doc_id", "left_semi").unionByName(
        docs.where(drawn(others, n_other)).join(noted, "doc_id", "left_anti"))
    rows = label_votes(sample, labels).join(sample, "doc_id").orderBy("doc_id").toArrow()
    targets = np.array([[posterior[a][tuple(v)] for v in zip(*(rows.column(n).to_pylist() for n in group))] for a, group in ASPECTS.items()], float)
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, targets.reshape(len(ASPECTS), -1))


def scores(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """All rows and columns of ``docs`` with ``poor`` and ``abusive``, the chances that the text is; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = scorer.chances(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *ASPECTS])

    own = docs.select([F.col(c).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ASPECTS])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema] + [f"{a} double" for a in ASPECTS]
    return own.mapInArrow(run, ", ".join(fields))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are neither poor nor abusive more likely than not, with both chances."""
    return scores(docs, train(docs, labels)).where(" and ".join(f"{a} <= 0.5" for a in ASPECTS))


def documents_kept(spark, folder: str) -> DataFrame:
    """Ids of the documents worth training on, with the chances that they are poor or abusive after all."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", *ASPECTS)

"""Toxicity scores from weak supervision.

Many weak voters look at a text: words of a small lexicon, and words and word beginnings that stand out in labelled
toxic texts.  A generative label model estimates how accurate each voter is and how far voters repeat one another,
and turns their votes into a probability for each text of a bounded sample.  A linear classifier learns these
probabilities from all words and word beginnings, and scores the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.words import mix, word_slices

#: Texts to learn from, chosen by a hash of their id: with a label, and without.
LABELLED, UNLABELLED = 8000, 3000
FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings that are features, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
VOTERS, COEFFICIENTS = 300, 1000
#: Common insults; each is a voter.
LEXICON = (
    "bastard clown disgusting dumb filth freak garbage idiot imbecile jerk loser lunatic moron pathetic pig scum "
    "shut stupid trash ugly vermin worthless"
).split()


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets and distinct features of the texts of each slice."""
    for words in word_slices(column, fold_ascii=True):
        letter = np.ones(256, dtype=bool)
        letter[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False
        start, end = words.start.copy(), words.end.copy()
        for _ in range(3):  # punctuation around a word doesn't count
            end -= (end > start) & ~letter[words.data[np.maximum(end - 1, 0)]]
            start += (end > start) & ~letter[words.data[np.minimum(start, len(words.data) - 1)]]
        hashes = [mix(words.spans(start, end) + np.uint64(1))]
        rows = [words.row]
        for length in BEGINNINGS:
            longer = np.flatnonzero(end - start >= length)
            hashes.append(words.spans(start[longer], start[longer] + length))
            rows.append(words.row[longer])
        both = np.unique(np.concatenate(rows) * FEATURES + (np.concatenate(hashes) % np.uint64(FEATURES)).astype(np.int64))
        yield words.first_row, np.searchsorted(both, np.arange(words.rows + 1) * FEATURES), both % FEATURES


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability that each text is toxic, from 0/1 ``votes`` (texts x voters) and labels (1, 0, or -1: none).

    Voters are taken as independent given the class, but for their measured correlation: one that correlates with
    others counts for less.  Given labels are one more voter, whose accuracy is estimated as well.
    """
    labelled = given >= 0
    belief = np.where(labelled, 0.05 + 0.9 * (given == 1), np.clip(votes.any(axis=1), 0.1, 0.9))
    accuracy = 0.95
    for _ in range(rounds):
        toxic, clean = belief.sum() + 1e-9, (1 - belief).sum() + 1e-9
        hit, false = (belief @ votes + 0.5) / (toxic + 1), ((1 - belief) @ votes + 0.5 * toxic / clean) / (clean + 1)
        hit, false = np.clip(hit, 1e-6, 1 - 1e-6), np.clip(false, 1e-6, 1 - 1e-6)
        # Correlation within the classes: what is left of the votes once the class explains its part.
        left = votes - belief[:, None] * hit - (1 - belief[:, None]) * false
        spread = left / np.maximum(np.sqrt((left**2).sum(axis=0)), 1e-9)
        weight = 1 / np.maximum(((spread.T @ spread) ** 2).sum(axis=0), 1)
        present, absent = weight * np.log(hit / false), weight * np.log((1 - hit) / (1 - false))
        score = np.log(toxic / clean) + votes @ (present - absent) + absent.sum()
        score += np.where(labelled, np.where(given == 1, 1, -1) * np.log(accuracy / (1 - accuracy)), 0)
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        if labelled.any():
            agreed = np.where(given == 1, belief, 1 - belief)[labelled].mean()
            accuracy = float(np.clip(agreed, 0.8, 0.99))
    return belief


def telling_features(row: np.ndarray, features: np.ndarray, belief: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Features that go with toxic or clean texts more than chance allows among so many, and their toxic shares."""
    texts = np.bincount(features, minlength=FEATURES).astype(float)
    toxic = np.bincount(features, belief[row], minlength=FEATURES)
    base = np.clip(belief.mean(), 1e-6, 1 - 1e-6)
    share = np.clip(toxic / np.maximum(texts, 1), 1e-9, 1 - 1e-9)
    surprise = texts * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    chosen = np.flatnonzero(surprise > np.log(max((texts > 0).sum(), 1)) + 2)
    chosen = np.sort(chosen[np.argsort(-surprise[chosen], kind="stable")][:most])
    return chosen, share[chosen]


def presence(row: np.ndarray, features: np.ndarray, chosen: np.ndarray, texts: int) -> np.ndarray:
    """Which of the chosen features each text has, as 0 and 1."""
    table = np.zeros((texts, len(chosen)), dtype=np.float32)
    if len(chosen):
        at = np.minimum(np.searchsorted(chosen, features), len(chosen) - 1)
        there = chosen[at] == features
        table[row[there], at[there]] = 1
    return table


def linear_classifier(
    row: np.ndarray, features: np.ndarray, belief: np.ndarray, rounds: int = 300, penalty: float = 0.3
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by accelerated gradient steps."""
    chosen, _ = telling_features(row, features, belief, COEFFICIENTS)
    x = np.column_stack([presence(row, features, chosen, len(belief)), np.ones(len(belief), dtype=np.float32)])
    direction = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        length = np.linalg.norm(direction)
        direction /= length
    step = 1 / (0.3 * length + penalty)
    weight, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -30, 30))) - belief
        moved = ahead - step * (x.T @ error.astype(np.float32) + penalty * ahead)
        ahead = moved + i / (i + 3) * (moved - weight)
        weight = moved
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[chosen] = weight[:-1]
    return weights, float(weight[-1])


def choose_voters(row: np.ndarray, features: np.ndarray, given: np.ndarray) -> np.ndarray:
    """The lexicon's words, and the features that mark labelled toxic texts off from labelled clean ones."""
    _, _, lexicon = next(text_features(pa.array([" ".join(LEXICON)])))
    labelled = given[row] >= 0
    if not (given >= 0).any():
        return lexicon
    kept = np.cumsum(given >= 0) - 1
    marked, share = telling_features(kept[row[labelled]], features[labelled], given[given >= 0].astype(float), VOTERS)
    return np.union1d(marked[share > 0.5], lexicon)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, features in text_features(batch.column(1)):
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(lists)), lists], names=["given", "features"]
            )


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text of (doc_id, text), learning from rows where ``learn_from`` (on doc_id) holds.

    ``labels`` has doc_id and toxic (1 or 0; others are left out, and of several for one document the highest counts).
    Returns doc_id and score, 0 to 1.  A null text scores as an empty one: what a text without any word would get.
    Repeated rows each get a row.  Without labels, the lexicon alone tells toxic texts.
    """
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    usable = labels.where(learn_from & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    labelled_share = LABELLED / max(usable.count(), 1)
    chosen = usable.where(drawn < labelled_share).groupBy("doc_id").agg(F.max("toxic").alias("given"))
    other_share = UNLABELLED / max(texts.count(), 1)
    # About LABELLED rows are chosen, so they can go to every machine.
    sample = texts.where(learn_from).join(F.broadcast(chosen), "doc_id", "left")
    sample = sample.where(F.col("given").isNotNull() | (drawn > 1 - other_share))
    table = sample.select(F.coalesce("given", F.lit(-1)).alias("given"), "text").mapInArrow(
        _featured, "given int, features array<int>"
    ).toArrow()

    given = table["given"].to_numpy()
    lists = table["features"].combine_chunks()
    features = lists.flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    row = np.repeat(np.arange(len(given)), np.diff(offsets))
    votes = presence(row, features, choose_voters(row, features, given), len(given))
    weights, bias = linear_classifier(row, features, label_model(votes, given)) if len(given) else (np.zeros(FEATURES), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for first, offsets, features in text_features(batch.column(1)):
                total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=float)])
                value = np.clip(total[offsets[1:]] - total[offsets[:-1]] + bias, -30, 30)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(value)), pa.array(1 / (1 + np.exp(-value)))],
                    names=["doc_id", "score"],
                )

    return texts.mapInArrow(score, "doc_id long, score double")

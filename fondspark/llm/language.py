"""Language identification by unigrams over pieces, summed over all ways to cut a word into pieces.

Every language has a probability for each piece of a fixed public vocabulary.  A word's probability is the sum over
all its segmentations, which a forward pass gives; the probabilities are learned by expectation maximisation with
the matching backward pass.  A text's score multiplies those of its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.remember import forget, remembered
from fondspark.llm.staging import staged
from fondspark.llm.words import Words, word_slices

#: Documents of each language to learn from, chosen by a hash of their id, and passes over their words.
SAMPLE, PASSES = 2000, 3
MAX_PIECE = 10
#: Bytes of a word that are summed before the sums are rescaled, so that they stay within a double's range.
WINDOW = 24
SMOOTHING = 0.1
REMEMBERED = 400_000
UNKNOWN = "und"
_WORD_START = "▁"


@dataclass
class Pieces:
    """Hashes of a vocabulary's pieces; single bytes are always pieces, so every word has a segmentation."""

    hashes: np.ndarray
    likely: np.ndarray  # for each value of a hash's top 20 bits, whether a piece may have it

    @staticmethod
    def of(model_path: str) -> Pieces:
        """The lower-case pieces of a sentencepiece file of up to ``MAX_PIECE`` bytes."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        texts = {model.id_to_piece(i).replace(_WORD_START, "").lower().encode() for i in range(model.get_piece_size())}
        texts = {t for t in texts if 1 < len(t) <= MAX_PIECE and not t.startswith(b"<") and b" " not in t}
        longer = next(word_slices(pa.array([b" ".join(sorted(texts)).decode()]))).hashes()
        hashes = np.unique(np.concatenate([longer, byte_hashes()]))
        likely = np.zeros(1 << 20, dtype=bool)
        likely[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return Pieces(hashes, likely)


def byte_hashes() -> np.ndarray:
    """The hash of every single byte, as part of a word."""
    values = [b for b in range(256) if b not in (32, *range(9, 14))]
    words = Words.of_bytes(np.array(values, dtype=np.uint8))
    return words.spans(np.arange(len(values)), np.arange(1, len(values) + 1))


@dataclass
class Matches:
    """Where pieces occur in one window of some words, ordered by where they end.

    Sums have a row for each place in the window, after ``MAX_PIECE`` rows for the places up to its start, since a piece
    may start before the window it ends in.
    """

    word: np.ndarray
    start: np.ndarray  # row of the sums
    piece: np.ndarray
    ends: np.ndarray  # slices of the above for each end position
    length: np.ndarray  # of each word's part in the window

    @staticmethod
    def find(words: Words, chosen: np.ndarray, pieces: Pieces, begin: int) -> Matches:
        """Occurrences in the chosen words of a slice that end in the window after ``begin`` bytes."""
        start = words.start[chosen] + begin
        length = np.minimum(words.end[chosen] - start, WINDOW)
        found: list[tuple[np.ndarray, ...]] = []
        ends = [0]
        for end in range(1, int(length.max(initial=0)) + 1):
            alive = np.flatnonzero(length >= end)
            size = 0
            for first in range(max(-begin, end - MAX_PIECE), end):
                hashes = words.spans(start[alive] + first, start[alive] + end)
                hit = np.flatnonzero(pieces.likely[(hashes >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(pieces.hashes, hashes[hit]), len(pieces.hashes) - 1)
                true = pieces.hashes[at] == hashes[hit]
                found.append((alive[hit[true]], np.full(true.sum(), MAX_PIECE - 1 + first), at[true]))
                size += len(found[-1][0])
            ends.append(ends[-1] + size)
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return Matches(*columns, np.array(ends), length)

    def forward(self, chance: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Sums over all segmentations of each word's beginnings, from the last ``MAX_PIECE`` before the window."""
        n = len(self.length)
        sums = np.concatenate([before, np.zeros((len(self.ends) - 1, n))])
        for end in range(1, len(self.ends)):
            own = slice(self.ends[end - 1], self.ends[end])
            word = self.word[own]
            sums[MAX_PIECE - 1 + end] = np.bincount(word, sums[self.start[own], word] * chance[self.piece[own]], minlength=n)
        return sums

    def whole(self, sums: np.ndarray) -> np.ndarray:
        """The sum at the end of each word's part."""
        return np.maximum(sums[MAX_PIECE - 1 + self.length, np.arange(len(self.length))], 1e-300)

    def backward(self, chance: np.ndarray, sums: np.ndarray, after: np.ndarray) -> np.ndarray:
        """How often each piece is expected; fills ``after``, which comes with what follows the window."""
        total = np.zeros(len(chance))
        for end in range(len(self.ends) - 1, 0, -1):
            own = slice(self.ends[end - 1], self.ends[end])
            word, start = self.word[own], self.start[own]
            passed = chance[self.piece[own]] * after[MAX_PIECE - 1 + end, word]
            np.add.at(after, (start, word), passed)
            total += np.bincount(self.piece[own], passed * sums[start, word], minlength=len(chance))
        return total


def _word_begin(n: int) -> np.ndarray:
    """Sums before the first byte of ``n`` words."""
    sums = np.zeros((MAX_PIECE, n))
    sums[-1] = 1
    return sums


def word_logs(words: Words, chosen: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """The logarithm of each chosen word's probability in each language."""
    length = words.end[chosen] - words.start[chosen]
    logs = np.zeros((len(chosen), len(chances)))
    left, begin, before = np.arange(len(chosen)), 0, [_word_begin(len(chosen))] * len(chances)
    while len(left):
        matches = Matches.find(words, chosen[left], pieces, begin)
        begin += WINDOW
        longer = length[left] > begin
        for i, chance in enumerate(chances):
            sums = matches.forward(chance, before[i])
            whole = matches.whole(sums)
            logs[left, i] += np.log(whole)
            before[i] = sums[-MAX_PIECE:, longer] / whole[longer]
        left = left[longer]
    return logs


def expected_pieces(
    words: Words, chosen: np.ndarray, pieces: Pieces, chance: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """How often each piece is expected in the chosen words, which occur ``counts`` times."""
    length = words.end[chosen] - words.start[chosen]
    left, begin, before = np.arange(len(chosen)), 0, _word_begin(len(chosen))
    windows = []
    while len(left):
        matches = Matches.find(words, chosen[left], pieces, begin)
        sums = matches.forward(chance, before)
        windows.append((left, begin, before))
        begin += WINDOW
        longer = length[left] > begin
        left, before = left[longer], sums[-MAX_PIECE:, longer] / matches.whole(sums)[longer]
    total, following = np.zeros(len(chance)), np.zeros((MAX_PIECE, 0))
    for left, begin, before in reversed(windows):
        if begin < windows[-1][1]:  # the last window's are still at hand
            matches = Matches.find(words, chosen[left], pieces, begin)
            sums = matches.forward(chance, before)
        longer, whole, after = length[left] > begin + WINDOW, matches.whole(sums), np.zeros_like(sums)
        after[-MAX_PIECE:, longer] = following / whole[longer]
        ended = np.flatnonzero(~longer)
        after[MAX_PIECE - 1 + matches.length[ended], ended] = counts[left[ended]] / whole[ended]
        total += matches.backward(chance, sums, after)
        following = after[:MAX_PIECE]
    return total


def learn_pieces(texts: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the probability of each piece in each, from (doc_id, text, lang)."""
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    chance = np.full((len(languages), len(pieces.hashes)), 1 / len(pieces.hashes))
    if not languages:
        return languages, chance
    # A share of each language's documents, so that about SAMPLE of them are chosen wherever they are stored.
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    words = texts.where(drawn).select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    words = staged(words.where("word != ''").groupBy("lang", "word").count(), "language-words")

    for _ in range(PASSES):
        known = words.sparkSession.sparkContext.broadcast((pieces, languages, chance))

        def expect(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            forget()
            pieces, languages, chance = known.value
            total = np.zeros_like(chance)
            for batch in batches:
                of = np.array([languages.index(x) for x in batch.column(0).to_pylist()], dtype=np.int64)
                counts = batch.column(2).to_numpy().astype(float)
                for part in word_slices(batch.column(1)):
                    row = part.first_row + part.row
                    for i in range(len(languages)):
                        own = np.flatnonzero(of[row] == i)
                        total[i] += expected_pieces(part, own, pieces, chance[i], counts[row[own]])
            i, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(piece), pa.array(total[i, piece])], names=["lang", "piece", "n"]
            )

        expected = words.mapInArrow(expect, "lang long, piece long, n double").groupBy("lang", "piece")
        table = expected.agg(F.sum("n").alias("n")).toArrow()  # at most a row for each language and piece
        chance = np.full_like(chance, SMOOTHING)
        chance[table["lang"].to_numpy(), table["piece"].to_numpy()] += table["n"].to_numpy()
        chance /= chance.sum(axis=1, keepdims=True)
    return languages, chance


class WordScores:
    """Scores of words in all languages, kept for words seen before by the same worker."""

    def __init__(self, pieces: Pieces, chance: np.ndarray):
        self.pieces, self.chance = pieces, chance
        self.hashes, self.scores = np.zeros(0, dtype=np.uint64), np.zeros((0, len(chance)))

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each word of a slice its place in a table of scores, and that table."""
        hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        scores = np.empty((len(hashes), len(self.chance)))
        scores[known] = self.scores[at[known]]
        new = np.flatnonzero(~known)
        scores[new] = word_logs(words, first[new], self.pieces, self.chance)
        if len(self.hashes) + len(new) > REMEMBERED:
            self.hashes, self.scores = hashes, scores
        else:
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.scores = np.insert(self.scores, at[new], scores[new], axis=0)
        return place, scores


def identify_languages(docs: DataFrame, learn_from: Column, model_path: str) -> DataFrame:
    """The language of every whole text, learned from text and lang of the rows where ``learn_from`` holds.

    Returns doc_id, text_hash, lang_pred and score, the probability of that language among those learned.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there is nothing to learn from.  Ties go to the
    first language by name.  Repeated rows each get a row.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    hashed = F.xxhash64("text").alias("text_hash")
    texts = docs.select(F.col("doc_id").cast("long"), hashed, "text", "lang", letters.alias("letters"), learn_from.alias("learn"))
    pieces = Pieces.of(model_path)
    languages, chance = learn_pieces(texts.where("learn and letters and lang is not null"), pieces)
    model, name = docs.sparkSession.sparkContext.broadcast((pieces, chance)), uuid.uuid4().hex

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = remembered(name, lambda: WordScores(*model.value))
        for batch in batches:
            for words in word_slices(batch.column(2)):
                place, scores = words_of.of(words)
                total = np.zeros((words.rows, len(languages)))
                for i, s in enumerate(scores.T):
                    total[:, i] = np.bincount(words.row, s[place], minlength=words.rows)
                best = total.argmax(axis=1) if len(languages) else np.zeros(words.rows, dtype=int)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if len(languages) else best
                told = batch.column(3).slice(words.first_row, words.rows).to_numpy(zero_copy_only=False) & bool(languages)
                names = np.array([*languages, UNKNOWN], dtype=object)[np.where(told, best, len(languages))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.rows),
                        batch.column(1).slice(words.first_row, words.rows),
                        pa.array(names, pa.string()),
                        pa.array(np.where(told, share, 0.0).astype(float)),
                    ],
                    names=["doc_id", "text_hash", "lang_pred", "score"],
                )

    lowered = texts.select("doc_id", "text_hash", F.lower("text").alias("text"), "letters")
    return lowered.mapInArrow(identify, "doc_id long, text_hash long, lang_pred string, score double")

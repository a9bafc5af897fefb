"""Language-model scores from n-gram tries in Elias-Fano form.

The model has every word, pair and triple of words of the training texts, however rare.  Texts are dealt into groups, and
each group lists its n-grams as a trie.  Branches of these tries are dealt by the hash of their top, so that all groups'
uses of an n-gram meet in one task, which adds them up and sends the totals back.  No task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.words import mix, word_slices

#: Bytes of text in a group, and for each of the parts that branches are dealt to.
GROUP_BYTES = 12 << 20
#: Bits of the hashes that tell words and pairs apart, and the words that follow one pair.
TOP_BITS, NEXT_BITS = 54, 32
#: How many uses the shorter n-gram's probability counts for.
PRIOR = 64.0
END = np.uint64(0x3C79AC492BA7B653)
_STEP = np.uint64(0xD1342543DE82EF95)


def elias_fano(values: np.ndarray) -> bytes:
    """A rising sequence of whole numbers: low bits as they are, high bits in unary."""
    n = len(values)
    if not n:
        return b""
    bits = max(int(values[-1]) // n, 1).bit_length() - 1
    ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    unary[ones] = 1
    low = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - bits :]
    return bytes([bits]) + np.packbits(low).tobytes() + np.packbits(unary).tobytes()


def from_elias_fano(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a sequence."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    bits, packed = data[0], np.frombuffer(data, dtype=np.uint8, offset=1)
    cut = (n * data[0] + 7) // 8
    low = np.zeros((n, 64), dtype=np.uint8)
    low[:, 64 - bits :] = np.unpackbits(packed[:cut], count=n * bits).reshape(n, bits)
    high = np.flatnonzero(np.unpackbits(packed[cut:])) - np.arange(n)
    return np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64) | high.astype(np.uint64) << np.uint64(bits)


def _counts_out(counts: np.ndarray) -> bytes:
    """Counts with their first bytes together, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T[:5]).tobytes()


def _counts_in(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(5, -1)
    counts = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    counts[:, :5] = planes.T
    return counts.view("<i8").ravel()


@dataclass
class Trie:
    """The n-grams of some texts: words and pairs of words on top, and below each pair the words that follow it."""

    top: np.ndarray  # hashes, in order; those of words are even, those of pairs odd
    below: np.ndarray  # place of the pair, then hash of the next word, in order
    word: np.ndarray  # for each token, the place of its word
    pair: np.ndarray  # the place of the pair that ends there, or -1
    triple: np.ndarray  # the place below of the triple that ends there, or -1

    @staticmethod
    def of(row: np.ndarray, hashes: np.ndarray) -> Trie:
        """From the text and the hash of each token."""
        n = len(hashes)
        second, third = np.flatnonzero(row[1:] == row[:-1]) + 1, np.flatnonzero(row[2:] == row[:-2]) + 2
        pairs = mix(hashes[second - 1] * _STEP + hashes[second])
        keys = np.concatenate([hashes, pairs]) >> np.uint64(64 - TOP_BITS) | np.uint64(1)
        keys[:n] ^= np.uint64(1)
        top, place = np.unique(keys, return_inverse=True)
        pair, triple = np.full(n, -1), np.full(n, -1)
        pair[second] = place[n:]
        keys = pair[third - 1].astype(np.uint64) << np.uint64(NEXT_BITS) | hashes[third] >> np.uint64(64 - NEXT_BITS)
        below, triple[third] = np.unique(keys, return_inverse=True)
        return Trie(top, below, place[:n], pair, triple)

    def uses(self, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the tokens marked in ``counted`` end each n-gram on top and below."""
        top = np.bincount(self.word[counted], minlength=len(self.top))
        top += np.bincount(self.pair[counted & (self.pair >= 0)], minlength=len(self.top))
        return top, np.bincount(self.triple[counted & (self.triple >= 0)], minlength=len(self.below))

    def log_probabilities(self, top: np.ndarray, below: np.ndarray, norm: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each token alone, and after the two before it, from how often each n-gram occurs in all training texts.

        The probability after a context is its share of the context's uses, to which ``PRIOR`` uses are added that are
        spread as the shorter context has it.  So probabilities add up to one after every context.
        """
        single = (top[self.word] + 1.0) / norm
        model = single.copy()
        at = np.flatnonzero(self.pair >= 0)
        model[at] = (top[self.pair[at]] + PRIOR * model[at]) / (top[self.word[at - 1]] + PRIOR)
        at = np.flatnonzero(self.triple >= 0)
        model[at] = (below[self.triple[at]] + PRIOR * model[at]) / (top[self.pair[at - 1]] + PRIOR)
        return np.log10(single), np.log10(model)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of tokens of each row, and the row and hash of each token; every text ends in ``END``."""
    for words in word_slices(column, fold_ascii=True):
        ends = np.cumsum(words.counts)
        row = np.insert(words.row, ends, np.arange(words.rows))
        yield words.first_row, words.counts + 1, row, np.insert(words.hashes(), ends, END)


def _group_trie(texts: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, Trie]:
    """The texts in an order that is always the same, the number of tokens of each, each token's text, and their trie."""
    counts, rows, hashes, first = [], [], [], 0
    for chunk in texts["text"].chunks:
        for start, n, row, found in _tokens(chunk):
            counts.append(n)
            rows.append(first + start + row)
            hashes.append(found)
        first += len(chunk)
    row = np.concatenate(rows)
    return texts, np.concatenate(counts), row, Trie.of(row, np.concatenate(hashes))


_BRANCHES = "part int, texts int, tops int, top binary, top_uses binary, nexts int, below binary, below_uses binary"
_TOTALS = "texts int, part int, tokens long, distinct long, top binary, below binary"


def _list_branches(parts: int):
    """A function that cuts the trie of a group of texts into the branches for each part, even if there are none."""
    width = (1 << TOP_BITS) // parts // 2 * 2 + 2

    def branches(texts: pa.Table) -> pa.Table:
        group = texts["texts"][0].as_py()
        texts, _, row, trie = _group_trie(texts)
        held_out = texts["held_out"].fill_null(True).to_numpy()
        top_uses, below_uses = trie.uses(~held_out[row])
        cuts = np.searchsorted(trie.top, np.arange(parts + 1, dtype=np.uint64) * np.uint64(width))
        below_cuts = np.searchsorted(trie.below, cuts.astype(np.uint64) << np.uint64(NEXT_BITS))
        rows = []
        for part in range(parts):
            (a, b), (c, d) = cuts[part : part + 2], below_cuts[part : part + 2]
            top = trie.top[a:b] - np.uint64(part * width)
            below = trie.below[c:d] - (np.uint64(a) << np.uint64(NEXT_BITS))
            tops = b - a, elias_fano(top), _counts_out(top_uses[a:b])
            rows.append((part, group, *tops, d - c, elias_fano(below), _counts_out(below_uses[c:d])))
        return _table(rows, _BRANCHES)

    return branches


def _add_up(branches: pa.Table) -> pa.Table:
    """For each group's branches of one part, how often their n-grams occur in all groups.

    Every group also learns how many tokens and distinct words the part has.
    """
    rows = branches.to_pylist()
    tops = [from_elias_fano(r["top"], r["tops"]) for r in rows]
    ends = np.cumsum([r["tops"] for r in rows])
    merged, place = np.unique(np.concatenate(tops), return_inverse=True)
    top = np.bincount(place, np.concatenate([_counts_in(r["top_uses"]) for r in rows]), len(merged)).astype(np.int64)
    words = top[merged & np.uint64(1) == 0]
    sums, top = (words.sum(), np.count_nonzero(words)), top[place]
    keys = []
    for r, end in zip(rows, ends, strict=True):
        below = from_elias_fano(r["below"], r["nexts"])
        pair = place[end - r["tops"] + (below >> np.uint64(NEXT_BITS)).astype(np.int64)].astype(np.uint64)
        keys.append(pair << np.uint64(NEXT_BITS) | below & np.uint64((1 << NEXT_BITS) - 1))
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    below = np.bincount(place, np.concatenate([_counts_in(r["below_uses"]) for r in rows]), len(merged))[place].astype(np.int64)
    below_ends = np.cumsum([r["nexts"] for r in rows])
    found = [
        (r["texts"], r["part"], *sums, _counts_out(top[a - r["tops"] : a]), _counts_out(below[b - r["nexts"] : b]))
        for r, a, b in zip(rows, ends, below_ends, strict=True)
    ]
    return _table(found, _TOTALS)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*[x.split() for x in schema.split(", ")], strict=True)
    return pa.table([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of the texts that are not held out.

    Tokens are words with A-Z in lower case, and an end after each text; a null text is empty.  One-word probabilities
    are (count + 1) / (tokens + distinct + 1).  Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 from one-word probabilities) and score (log10 from all n-grams of up to three words).
    Texts where ``held_out`` is null are scored, but not learned from.  Repeated rows each get a row.  Other columns than
    doc_id and text are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    groups = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // GROUP_BYTES + 1

    def score(key: tuple, texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts, n, row, trie = _group_trie(texts)
        parts = totals.sort_by("part")
        top, below = (np.concatenate([_counts_in(x.as_py()) for x in parts[name]]) for name in ("top", "below"))
        tokens, distinct = (totals[name].to_numpy().sum() for name in ("tokens", "distinct"))
        single, model = trie.log_probabilities(top, below, tokens + distinct + 1)
        starts = np.cumsum(n) - n
        known = np.add.reduceat((top[trie.word] > 0).astype(np.int64), starts)
        columns = [texts["doc_id"], texts["held_out"], pa.array(n), pa.array(known), pa.array(np.full(len(n), tokens))]
        columns += [pa.array(np.add.reduceat(logs, starts)) for logs in (single, model)]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    grouped = texts.withColumn("texts", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")).groupBy("texts")
    totals = grouped.applyInArrow(_list_branches(groups), _BRANCHES).groupBy("part").applyInArrow(_add_up, _TOTALS)
    return grouped.cogroup(totals.groupBy("texts")).applyInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )

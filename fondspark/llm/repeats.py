"""Removal of passages that already stand in an earlier document, by hashing the units of each line.

Passages are often pasted into the middle of a line, so a line is hashed in smaller units: one starts at each line's
first word, at each word with a capital letter, after each sentence's end, and at about one word in twelve that its own
hash picks, so that text without capitals and stops has units too.  Units are hashed in blocks: as many neighbours as
make up ``BLOCK_WORDS`` words.  Words that each stood somewhere before, but never side by side, are therefore no repeat.
The earliest place of each block in the corpus keeps it.  Later ones are removed where they cover at least ``min_words``
words in a row; single repeated sentences stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.llm.staging import staged
from fondspark.llm.words import Words, mix, word_slices

_STOPS = np.isin(np.arange(256), list(b".!?"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_LINE_END = 10
#: Units are joined with their neighbours until they hold so many words.
BLOCK_WORDS = 8
_BORDER_EVERY = np.uint64(12)
_STEP = 0xD1342543DE82EF95
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def _unit_starts(words: Words) -> np.ndarray:
    """Which words start a unit."""
    data, start, end = words.data, words.start, words.end
    first = data[start]
    after = data[np.minimum(start + 1, len(data) - 1)]
    # In UTF-8, the capitals from A-grave to Thorn are C3 80 to C3 9E.
    capital = _CAPITALS[first] | ((first == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    starts = capital | (mix(words.hashes()) % _BORDER_EVERY == 0)
    if len(start):
        lines = np.concatenate([[0], np.cumsum(data == _LINE_END)])
        starts[0] = True
        starts[1:] |= (words.row[1:] != words.row[:-1]) | (lines[start[1:]] != lines[start[:-1]])
        starts[1:] |= _STOPS[data[end[:-1] - 1]]
    return starts


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _blocks(words: Words) -> tuple[np.ndarray, ...]:
    """First word, word after the last, and digest of each block; spacing doesn't count.

    A block starts with each unit and takes in the following ones, and one ends with each unit and takes in those before
    it, so that both ends of a passage are covered.  Blocks stay within their text.
    """
    n = len(words.start)
    edges = np.append(np.flatnonzero(_unit_starts(words)), n)
    if n < BLOCK_WORDS:
        return edges[:0], edges[:0], words.hashes()[:0]
    begin, end = edges[:-1], edges[1:]
    onward = np.minimum(np.searchsorted(edges, begin + BLOCK_WORDS), len(edges) - 1)
    back = np.maximum(np.searchsorted(edges, end - BLOCK_WORDS, side="right") - 1, 0)
    first, stop = np.concatenate([begin, edges[back]]), np.concatenate([edges[onward], end])
    whole = (stop - first >= BLOCK_WORDS) & (words.row[first] == words.row[stop - 1])
    pairs = np.unique(first[whole] * (n + 1) + stop[whole])
    first, stop = pairs // (n + 1), pairs % (n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(words.hashes()) * _powers(_STEP, n), out=sums[1:])
    digest = (sums[stop] - sums[first]) * _powers(_STEP_BACK, n)[first]
    return first, stop, mix(digest + (stop - first).astype(np.uint64))


_BLOCKS = "doc_id long, text_hash long, at int, words int, digest long"


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch.column(2)):
            first, stop, digest = _blocks(words)
            row = words.row[first]
            begin = np.cumsum(words.counts) - words.counts
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.take(pa.array(words.first_row + row)) for c in batch.columns[:2]),
                    pa.array((first - begin[row]).astype(np.int32)),
                    pa.array((stop - first).astype(np.int32)),
                    pa.array(digest.view(np.int64)),
                ],
                names=["doc_id", "text_hash", "at", "words", "digest"],
            )


def _runs(blocks: list[dict], min_words: int) -> list[tuple[int, int]]:
    """First word and word after the last of each long enough stretch that the blocks cover."""
    runs: list[list[int]] = []
    for at, stop in sorted((b["at"], b["at"] + b["words"]) for b in blocks):
        if runs and at <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([at, stop])
    return [(a, b) for a, b in runs if b - a >= min_words]


def _remover(min_words: int, names: list[str]):
    """Cuts what repeated blocks cover out of the texts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            repeated = batch.column(names.index("_repeated")).to_pylist()
            kept, spans = texts.to_pylist(), [[] for _ in range(len(texts))]
            for words in word_slices(texts):
                begin = np.cumsum(words.counts) - words.counts
                for r in range(words.rows):
                    place = words.first_row + r
                    runs = _runs(repeated[place] or [], min_words)
                    if not runs:
                        continue
                    text, base, own = kept[place].encode(), words.text_start[r], begin[r]
                    cuts = [(int(words.start[own + a] - base), int(words.end[own + b - 1] - base)) for a, b in runs]
                    ends = [0, *[x for cut in cuts for x in cut], len(text)]
                    kept[place] = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)).decode()
                    spans[place] = [{"start": a, "end": b} for a, b in cuts]
            columns = dict(zip(names, batch.columns, strict=True))
            columns["text"] = pa.array(kept, pa.string())
            del columns["_repeated"]
            columns["removed"] = pa.array(
                spans, pa.list_(pa.struct([pa.field("start", pa.int64()), pa.field("end", pa.int64())]))
            )
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return remove


def remove_repeats(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Remove every passage of at least ``min_words`` words whose blocks all stand earlier in the corpus.

    Earlier means a smaller doc_id (null comes first), or a place further up in the same text.  Returns all columns of ``docs`` with the
    text that is left, and ``removed``: the byte spans of the original text that went, in order.  A document that
    repeats others throughout is left with an empty text; of words that repeat on and on, the first turn stays; null, empty and short texts stay as they are.  Rows equal in
    id and text count as one document, so neither loses text to the other.  Columns of ``docs`` named removed or _repeated
    are left out.
    """
    key = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    blocks = texts.mapInArrow(_list_blocks, _BLOCKS)
    place = F.struct("doc_id", "text_hash", "at")
    shared = blocks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    shared = staged(shared.where("first != last").select("digest", "first"), "shared-blocks")
    repeated = blocks.join(shared, "digest").where(place != F.col("first")).select(*key, F.struct("at", "words").alias("block"))
    by_text = repeated.groupBy(*key).agg(F.collect_set("block").alias("_repeated")).alias("found")
    docs = docs.drop("removed", "_repeated").alias("given")
    same = F.col("given.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("given.text") == F.col("found.text_hash"))
    joined = docs.join(by_text, same, "left").select("given.*", "found._repeated")
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.mapInArrow(_remover(min_words, joined.columns), out + ", removed array<struct<start:bigint,end:bigint>>")

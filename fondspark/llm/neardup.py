"""Near-duplicate documents by minimum hashing with darts.

A document is a set of distinct five-word shingles, however often each occurs.  Every shingle throws the same sequence of darts in every
document, at ranks that grow; a dart hits one of ``COORDINATES`` coordinates, and each coordinate keeps its earliest
dart.  Two documents agree in a coordinate as often as their sets agree.  Documents that agree in all
coordinates of a band are candidates, and only pairs that truly share enough shingles are linked.

Most candidates are copies of one source that were changed in different places, too far apart to be linked.  A parity
sketch of each set rules them out where bands meet, before any shingles are compared: see ``parity_sketches``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.llm.remember import forget
from fondspark.llm.staging import staged
from fondspark.llm.words import Words, mix, word_slices

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: With these bands, a pair at the threshold is missed once in 17,000 times.
BANDS, BAND_ROWS = 32, 6
COORDINATES = BANDS * BAND_ROWS
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 8
SKETCH = [f"bits{i}" for i in range(SKETCH_WORDS)]
_STEP = np.uint64(0xD1342543DE82EF95)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words; a shorter text is one run of all its words."""
    hashes, n = words.hashes(), len(words.start)
    rows, values = [], []
    begin = np.cumsum(words.counts) - words.counts
    for size in range(1, width + 1):
        if size == width:
            first = np.flatnonzero(words.row[: n - width + 1] == words.row[width - 1 :]) if n >= width else begin[:0]
        else:
            first = begin[words.counts == size]
        value = np.zeros(len(first), dtype=np.uint64)
        for i in range(size):
            value = value * _STEP + hashes[first + i]
        rows.append(words.row[first])
        values.append(mix(value))
    return np.concatenate(rows), np.concatenate(values)


def distinct_sets(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, in order."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def dart_signatures(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The earliest dart in each coordinate, for ``n`` rows; a row without shingles gets the largest value."""
    cell_row, cells = rows, mix(values)
    totals = np.bincount(cell_row, minlength=n)
    signature = np.full(n * COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    # So many darts for each row that an empty coordinate is rare; rows that have one throw more.
    reach = COORDINATES * (math.log(COORDINATES) + 4) / np.maximum(totals, 1)
    while len(cells):
        seeds, owners = cells, cell_row
        rank = np.zeros(len(seeds))
        while len(seeds):
            seeds = mix(seeds + _STEP)
            rank = rank - np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            near = rank <= reach[owners]
            seeds, owners, rank = seeds[near], owners[near], rank[near]
            dart = mix(seeds ^ np.uint64(0x5851F42D4C957F2D))
            place = owners * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
            # Rank first, so that the smallest value is the earliest dart; its own hash tells darts apart.
            early = (rank * 2.0**20).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
            np.minimum.at(signature, place, early)
        open_rows = (signature.reshape(n, COORDINATES) == np.iinfo(np.uint64).max).any(axis=1) & (totals > 0)
        keep = open_rows[cell_row]
        cells, cell_row = cells[keep], cell_row[keep]
        reach[open_rows] *= 2
    return signature.reshape(n, COORDINATES)


def parity_sketches(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """One bit for each of ``64 * SKETCH_WORDS`` cells: whether an odd number of the row's shingles fall into it.

    Each shingle that only one of two sets holds flips one bit, and shared ones flip none.  So two sketches never differ
    in more bits than their sets differ in shingles, and a filter on that number loses no pair.
    """
    width = 64 * SKETCH_WORDS
    cell = (mix(values + _STEP) % np.uint64(width)).astype(np.int64)
    odd = (np.bincount(rows * width + cell, minlength=n * width) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, width), axis=1).view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        for words in word_slices(batch.column(3)):
            rows, values = distinct_sets(*shingles(words))
            signature = dart_signatures(rows, values, words.rows)
            keys = np.zeros((words.rows, BANDS), dtype=np.uint64)
            for i in range(BAND_ROWS):
                keys = mix(keys * _STEP + signature[:, i::BAND_ROWS])
            keys += np.arange(BANDS, dtype=np.uint64)
            place = np.arange(len(words.start)) - np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
            whole = np.zeros(words.rows, dtype=np.uint64)
            np.add.at(whole, words.row, mix(words.hashes() + place.astype(np.uint64) * _STEP))
            bands = pa.ListArray.from_arrays(
                np.arange(0, words.rows * BANDS + 1, BANDS, dtype=np.int32), pa.array(mix(keys).reshape(-1).view(np.int64))
            )
            sizes = np.bincount(rows, minlength=words.rows).astype(np.int32)
            sketches = parity_sketches(rows, values, words.rows)
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.slice(words.first_row, words.rows) for c in batch.columns[:-1]),
                    pa.array(whole.view(np.int64)),
                    pa.array(sizes),
                    bands,
                    *(pa.array(np.ascontiguousarray(column)) for column in sketches.T),
                ],
                names=["doc_id", "text_hash", "node", "words_hash", "size", "bands", *SKETCH],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of each text as 32-bit hashes.

    Two texts of 20,000 words share one by chance in a tenth of all cases, which moves their similarity by 0.00005.
    """
    for batch in batches:
        for words in word_slices(batch.column(1)):
            rows, values = shingles(words)
            rows, values = distinct_sets(rows, (values >> np.uint64(32)).astype(np.uint32))
            offsets = np.searchsorted(rows, np.arange(words.rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first_row, words.rows),
                    pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int32))),
                ],
                names=["node", "shingles"],
            )


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes that ``links`` (a, b: class ids) connect; a class goes by its smallest member.

    Each round lets every class follow its smallest neighbour and contracts the links, which at least halves what
    is left of a chain.
    """
    while not links.isEmpty():
        both = links.select(F.col("a").alias("old"), F.col("b").alias("near"))
        both = both.unionByName(links.select(F.col("b").alias("old"), F.col("a").alias("near")))
        moves = both.groupBy("old").agg(F.min("near").alias("new")).where("new < old")
        moves = staged(moves, "class-moves")
        to = F.coalesce("new", "class_id").alias("class_id")
        classes = staged(
            classes.join(moves, F.col("class_id") == F.col("old"), "left").select("node", to), "classes"
        )
        for end in ("a", "b"):
            moved = F.coalesce("new", end)
            links = links.join(moves, F.col(end) == F.col("old"), "left").withColumn(end, moved).drop("old", "new")
        links = staged(links.where("a != b").distinct(), "class-links")
    return classes


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of every document.

    Documents are linked if they share at least 0.8 of their distinct five-word shingles, case apart; classes are what
    links connect.  A document is an id with a text, so different texts under one id, or under none, are documents of
    their own.  Returns doc_id, text_hash, class_id (the smallest doc_id of the class) and kept: true for one document
    of each class.  Texts with the same words are always in one class, and so are all empty texts; a null text has a
    class of its own.  Rows with one id and the same text give one row.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    texts = texts.withColumn("node", F.xxhash64("doc_id", "text_hash"))
    banded = texts.where("text is not null").select("doc_id", "text_hash", "node", "text").mapInArrow(
        _bands,
        "doc_id long, text_hash long, node long, words_hash long, size int, bands array<long>, "
        + ", ".join(f"{name} long" for name in SKETCH),
    )
    banded = staged(banded, "bands")
    # Copies are represented by one of them, so a text counts once however often it stands in the corpus.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    copies = banded.groupBy("words_hash").agg(F.min("node").alias("copy_of"), F.min(place).alias("first"))
    copies = staged(copies, "copies")
    firsts = copies.select(F.col("copy_of").alias("node"), "words_hash")
    single = banded.join(firsts, ["node", "words_hash"], "left_semi")
    # Most bands hold one document, so sketches and texts are only moved for documents that share a band.
    keys = single.select("node", F.explode("bands").alias("band"))
    shared = staged(keys.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b"), "shared")
    met = staged(keys.join(shared.select("band"), "band").distinct(), "bands-shared")
    wanted = staged(met.select("node").distinct(), "wanted")
    sketches = single.select("node", "size", *SKETCH).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    members = staged(met.join(sketches, "node").select("node", "size", *SKETCH, "band"), "band-members")
    sets = texts.select("node", "text").join(wanted, "node", "left_semi")
    # Texts are already dealt by node here, so that repeated rows go without another shuffle.
    sets = staged(sets.dropDuplicates(["node"]).mapInArrow(_sets, "node long, shingles array<int>"), "shingle-sets")

    # Only documents that share a band can join another's class.
    classes, turn = wanted.select("node", F.col("node").alias("class_id")), 0
    while True:
        placed = staged(members.join(classes, "node"), "placed")
        placed = staged(_with_centres(placed, turn), "centres")
        if placed.isEmpty():
            break
        classes, turn = merge_classes(classes, staged(_links(placed, sets), "links")), turn + 1
        # A centre has met all others of its band, so it need not meet them again.
        members = placed.where("not centre").select("node", "size", *SKETCH, "band")

    classed = copies.join(classes, F.col("copy_of") == F.col("node"), "left")
    classed = staged(classed.select("words_hash", "first", F.coalesce("class_id", "copy_of").alias("class")), "classed")
    firsts = classed.groupBy("class").agg(F.min("first").alias("kept_one"))
    firsts = staged(classed.join(firsts, "class").select("words_hash", "kept_one"), "kept-ones")
    named = banded.select("doc_id", "text_hash", "words_hash").join(firsts, "words_hash").select(
        "doc_id", "text_hash", F.col("kept_one.doc_id").alias("class_id"), (place == F.col("kept_one")).alias("kept")
    )
    nulls = texts.where("text is null").select("doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    return named.unionByName(nulls).distinct()


def _with_centres(placed: DataFrame, turn: int) -> DataFrame:
    """The documents of all bands that still hold several classes, and which of them are centres in this turn.

    At first that is the smallest node, which copies of one source mostly share.  Each later turn takes about four times
    as many, so that even a large band of unlike documents has all its pairs tested after a few turns.
    """
    order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
    placed = placed.withColumn("order", order)
    bands = placed.groupBy("band").agg(
        F.min("order").alias("first"),
        F.count(F.lit(1)).alias("members"),
        F.min("class_id").alias("least"),
        F.max("class_id").alias("most"),
    )
    bands = bands.where("least != most").select("band", "first", "members")
    drawn = F.shiftrightunsigned("order", 11) / F.lit(2.0**53) < (4.0**turn - 1) / F.col("members")
    centre = (F.col("order") == F.col("first")) | drawn
    return placed.join(bands, "band").select("node", "size", *SKETCH, "band", "class_id", centre.alias("centre"))


def _links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes with a linked pair of documents, testing each band's documents against its centres."""
    centres = placed.where("centre").select("band", F.struct("node", "class_id", "size", *SKETCH).alias("centre"))
    pairs = placed.drop("centre").join(centres, "band").where("class_id != centre.class_id")
    # Sets can't be similar enough if their sizes alone differ by more.
    pairs = pairs.where(F.least("size", "centre.size") >= SIMILARITY * F.greatest("size", "centre.size"))
    # Linked sets of x and y shingles differ in at most (x + y) * (1 - SIMILARITY) / (1 + SIMILARITY) of them.
    flipped = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"centre.{c}"))) for c in SKETCH), F.lit(0))
    pairs = pairs.where(flipped * (1 + SIMILARITY) <= (F.col("size") + F.col("centre.size")) * (1 - SIMILARITY) + 1e-6)
    pairs = pairs.select(
        F.least("node", "centre.node").alias("left"),
        F.greatest("node", "centre.node").alias("right"),
        F.least("class_id", "centre.class_id").alias("a"),
        F.greatest("class_id", "centre.class_id").alias("b"),
    )
    pairs = staged(pairs.distinct(), "pairs")
    one = sets.select(F.col("node").alias("left"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("right"), F.col("shingles").alias("y"))
    # Later turns have few pairs left, so only the sets that they name are moved.
    other = other.join(pairs.select("right"), "right", "left_semi")
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(one, "left")
        .join(other, "right")
        .where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
        .distinct()
    )

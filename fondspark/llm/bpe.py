"""Byte-pair encoding as a streaming transducer with bounded lookahead, and the way back to text.

The merge list itself says how far ahead a token can depend on later characters.  A long run of letters is
therefore encoded in windows: tokens further than that distance from the window's end can no longer change and
are emitted, so memory stays constant however long the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondspark.llm.remember import remembered

WINDOW = 256
STRETCH = 1 << 16
CACHED_WORDS = 250_000
#: Documents whose ids a task holds at a time.
ROWS_OUT = 128


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many characters before the end of a window may still be tokenised otherwise once more text follows.

    Text beyond the window can change a merge across the window's end, which frees or binds the symbol left of
    it.  Only a later merge can carry the change on, and its right part must be that symbol or a token made since
    that starts with it.  The longest such chain bounds the distance.  Each merge must make a token of its own.
    """
    made = {left + right: i for i, (left, right) in enumerate(merges)}
    reach: dict[str, tuple[list[int], list[int]]] = {}  # of each left part: merges, and the longest chain so far
    longest = 0
    for i, (left, right) in enumerate(merges):
        before = 0
        for n in range(1, len(right) + 1):
            if right[:n] in reach:
                at, length = reach[right[:n]]
                seen = len(at) if n == len(right) else bisect_right(at, made.get(right, -1))
                before = max(before, length[seen - 1] if seen else 0)
        at, length = reach.setdefault(left, ([], []))
        at.append(i)
        length.append(max(before + len(left), length[-1] if length else 0))
        longest = max(longest, length[-1])
    return longest


class WordTransducer:
    """Encodes one pre-split run of characters after another."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], word_end: str):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.vocabulary, self.word_end = vocabulary, word_end
        self.lookahead = sufficient_lookahead(merges)
        self.window = max(WINDOW, 2 * max(map(len, vocabulary), default=1))

    def _merged(self, symbols: list[str]) -> list[str]:
        rank, none = self.ranks.get, len(self.ranks)
        order = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (least := min(order)) < none:
            i = order.index(least)
            symbols[i] += symbols.pop(i + 1)
            del order[i]
            if i:
                order[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(order):
                order[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def tokens(self, run: str) -> Iterator[str]:
        """Tokens of ``run``, each as soon as it is stable."""
        start, span = 0, self.window + self.lookahead
        while len(run) - start > span:
            stable = start + self.window
            for token in self._merged(list(run[start : start + span])):
                if start + len(token) > stable:
                    break
                start += len(token)
                yield token
        yield from self._merged([*run[start:-1], run[-1] + self.word_end])


class BytesToText:
    """Turns tokens back into text one at a time, holding only the bytes of an unfinished character."""

    def __init__(self, word_end: str):
        self.bytes_of = {c: b for b, c in byte_alphabet().items()}
        self.word_end = word_end
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token: str) -> str:
        """The text that ``token`` completes; a word's last token also gives a space."""
        ends = bool(self.word_end) and token.endswith(self.word_end)
        body = token.removesuffix(self.word_end) if ends else token
        return self.state.decode(bytes(self.bytes_of[c] for c in body), ends) + " " * ends


class Memory(dict):
    """Answers for words seen before, in two generations, so that frequent words stay and memory is bounded."""

    earlier: dict[str, str] = {}

    def keep(self, key: str, value: str) -> str:
        """Store and return ``value``; very long keys are not stored."""
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if len(key) <= WINDOW:
            self[key] = value
        return value


class WordBpe:
    """Encoder for a vocabulary file of lower-cased, byte-level BPE with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.word_end = model["end_of_word_suffix"] or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.vocabulary = model["vocab"]
        self.transducer = WordTransducer(merges, self.vocabulary, self.word_end)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.separator = re.compile("[\x1c-\x1f]").search  # Python splits at these, the vocabulary's rule does not
        self.alphabet = byte_alphabet()
        self.names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.decimal = {t: str(i) for t, i in self.vocabulary.items()}
        self.named = {str(i): t for i, t in self.names.items()}
        self.known, self.spelled = Memory(), Memory()

    def _word_ids(self, word: str) -> str:
        """Ids of what stands between two spaces."""
        ids = self.known.earlier.get(word)
        if ids is None:
            runs = self.find_words(word)
            if len(runs) > 1:
                ids = " ".join([self.known.get(run) or self._word_ids(run) for run in runs])
            else:
                alphabet, decimal, tokens = self.alphabet, self.decimal, self.transducer.tokens
                runs = ["".join([alphabet[b] for b in run.encode()]) for run in runs]
                ids = " ".join([decimal[t] for run in runs for t in tokens(run)])
        return self.known.keep(word, ids)

    def _spelling(self, ids: str) -> str:
        text = self.spelled.earlier.get(ids)
        return self.spelled.keep(ids, text or " ".join(map(self.named.__getitem__, ids.split(" "))))

    def _stretches(self, text: str) -> Iterator[str]:
        """The text in pieces that end at a space, where no word or special token can be cut."""
        start = 0
        while len(text) - start > STRETCH:
            cut = next((i for i in range(start + STRETCH, len(text)) if text[i] in " \n"), len(text))
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encoded(self, text: str) -> Iterator[list[str]]:
        """For a stretch of text at a time, the decimal ids of each word, joined by a space."""
        get, miss = self.known.get, self._word_ids
        for stretch in self._stretches(text):
            for part in self.split_special(stretch) if "<|" in stretch else [stretch]:
                if part in self.special:
                    yield [str(self.special[part])]
                    continue
                # Lower-casing goes character by character, so a final capital sigma has no form of its own.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words = [part] if self.separator(part) else part.split()
                yield [ids for w in words if (ids := get(w) or miss(w))]

    def decoded(self, words: list[str]) -> str:
        """What the file's own rule makes of ids: it names no decoder, so tokens are joined by a space."""
        get, miss = self.spelled.get, self._spelling
        return " ".join([get(ids) or miss(ids) for ids in words])

    def text(self, ids: list[int]) -> str:
        """Readable text again: lower case, one space after each word."""
        machine = BytesToText(self.word_end)
        return "".join(self.names[i] if self.names[i] in self.special else machine.feed(self.names[i]) for i in ids)


def read_definition(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text; it is read where the job is planned and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_text(bpe: WordBpe, text: str, with_ids: bool) -> tuple[int, str, str, np.ndarray]:
    """Number of tokens, digests of the ids and of the decoded text, and the ids if asked for."""
    digest, decoded, n, ids = hashlib.sha256(), hashlib.sha256(), 0, array("i")
    for words in filter(None, bpe.encoded(text)):
        gap, part = " " if n else "", " ".join(words)
        digest.update((gap + part).encode())
        decoded.update((gap + bpe.decoded(words)).encode())
        n += part.count(" ") + 1
        if with_ids:
            ids.extend(map(int, part.split(" ")))
    return n, digest.hexdigest(), decoded.hexdigest(), np.array(ids, dtype=np.int32)


def encode_documents(docs: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space), decoded_sha256, and with
    ``with_ids`` the ids themselves.  A null or empty text has no tokens and the digests of an empty text; repeated
    rows each give a row.  Other columns of ``docs`` are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, vocabulary_path))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = remembered(definition.value, lambda: WordBpe(definition.value))
        for batch in batches:
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                n, digests, decoded, ids = zip(*[encoded_text(bpe, x.as_py() or "", with_ids) for x in part.column(1)])
                columns = [part.column(0), pa.array(n, pa.int64()), pa.array(digests), pa.array(decoded)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)

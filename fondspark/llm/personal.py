"""Finds personal data in texts: strict patterns, and boosted trees for what the patterns miss.

Strict patterns find addresses and numbers that stand alone.  They miss numbers that run into each other, such as a
card number right after a telephone number, and addresses written with ``(at)`` and ``(dot)``.  Loose generators
therefore propose many overlapping spans, and boosted trees judge each by its format and the characters around it.
The trees learn from the corpus: a proposal that is a strict find is an example, one that isn't is a counterexample,
and one within a row of numbers that the strict patterns gave up on is left out.  On proposals kept out of training, odds are
calibrated and each kind gets the lowest threshold that keeps its finds right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.llm.boosting import Booster, boost, calibrate
from fondspark.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Possessive repeats and starts at the edge of a run find the same spans as plain repeats, in linear time.
EMAIL = re.compile(rf"{LOCAL}++@{LABEL}++(?:\.{LABEL}++)++")
EMAIL_AT_EDGE = re.compile(rf"(?<!{LOCAL}){EMAIL.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_EMAIL = re.compile(
    rf"(?<!{LOCAL}){LOCAL}++(?:@| ?[(\[]at[)\]] ?){LABEL}++(?:(?:\.| ?[(\[]dot[)\]] ?){LABEL}++)++"
)
LOOSE_NUMBER = re.compile(r"(?<![0-9])[0-9]++(?:[ ().-]{1,3}+[0-9]++)*+")
DIGITS = re.compile("[0-9]+")
MARK = re.compile(r"\.| ?[(\[]dot[)\]] ?")
CARD_DIGITS, PHONE_DIGITS = range(14, 20), range(10, 16)

TRAINING_SPANS = 30_000  # proposals that the trees learn from, at most
RIGHT = 0.98  # share of right finds that a threshold has to keep
AT_ONCE = 50_000  # proposals judged in one step
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def octets_fit(groups: list[str]) -> bool:
    """Whether four numbers are at most 255."""
    return len(groups) == 4 and all(len(group.lstrip("0")) <= 3 and int(group.lstrip("0") or 0) <= 255 for group in groups)


def strict_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the strict patterns find, in order, and where they gave up on numbers in a row."""
    found, refused = [], []
    at = text.find("@")
    end = 0
    while at >= 0:
        match = EMAIL.match(text, end) or EMAIL_AT_EDGE.search(text, end)
        if not match:
            break
        end = match.end()
        found.append((match.start(), 0, end))
        at = text.find("@", end)
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        for match in pattern.finditer(text):
            groups = DIGITS.findall(match.group())
            digits = "".join(groups)
            if kind == 1:
                right = octets_fit(groups)
            elif kind == 2:
                right = len(digits) in CARD_DIGITS and passes_luhn(digits)
            else:
                right = len(digits) in PHONE_DIGITS
            if right:
                found.append((match.start(), kind, match.end()))
            elif kind > 1 and len(groups) > 1 and len(digits) > PHONE_DIGITS[0]:
                refused.append(match.span())
    return sorted(found), sorted(refused)


def proposals(text: str) -> Iterator[Span]:
    """Overlapping spans that may be personal data: addresses with all or some labels, and neighbouring digit groups."""
    if "@" in text or "at)" in text or "at]" in text:
        for match in LOOSE_EMAIL.finditer(text):
            ends = [mark.start() for mark in MARK.finditer(text, match.start(), match.end())]
            sign = re.search(r"@|[(\[]at[)\]]", match.group()).end() + match.start()
            yield from ((match.start(), 0, end) for end in [e for e in ends if e > sign][1:] + [match.end()])
    for run in LOOSE_NUMBER.finditer(text):
        groups = [match.span() for match in DIGITS.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            opened = start - (text[start - 1 : start] == "(")
            opened -= text[opened - 1 : opened] == "+" if opened else 0
            for j in range(i, len(groups)):
                digits += groups[j][1] - groups[j][0]
                if digits > CARD_DIGITS[-1]:
                    break
                if j == i + 3:
                    yield start, 1, groups[j][1]
                if digits in CARD_DIGITS:
                    yield start, 2, groups[j][1]
                if digits in PHONE_DIGITS:
                    yield opened, 3, groups[j][1]


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposed span as numbers."""
    start, kind, end = span
    part = text[start:end]
    groups = DIGITS.findall(part)
    digits = "".join(groups)
    sizes = [len(group) for group in groups] or [0]
    before, after = text[max(start - 1, 0) : start], text[end : end + 1]
    near = text[max(start - 24, 0) : start]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(part), len(digits), len(groups), min(sizes), max(sizes), len(set(part) & set(" ().-")),
        part.startswith("+"), part.count("."), part.count(" "), part.count("-"),
        kind == 2 and passes_luhn(digits), kind == 1 and octets_fit(groups) and part.count(".") == 3 and len(part) == len(digits) + 3,
        before.isalnum(), before in tuple("+-._("), after.isalnum(), after in tuple("-_)@"), after == "." and text[end + 1 : end + 2].isalnum(),
        sum(map(str.isdigit, near)), sum(map(str.isalpha, near)),
    ]


def overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span touches one of some spans."""
    return any(a < end and start < b for a, b in spans)


@dataclass
class Judge:
    """Trees with the least probability at which a proposal of each kind is personal data."""

    model: Booster
    thresholds: np.ndarray

    def more_spans(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposals that pass, the likeliest first where some overlap, beside the strict finds."""
        taken = np.zeros(0, dtype=np.int64)
        passed: list[tuple[float, Span]] = []
        edges = np.array([(start, end) for start, _, end in strict]).reshape(-1, 2)
        ends = np.maximum.accumulate(edges[:, 1]) if len(edges) else taken
        for some in batched(proposals(text), AT_ONCE):
            free = [s for s in some if not (n := int(np.searchsorted(edges[:, 0], s[2]))) or ends[n - 1] <= s[0]]
            if free:
                chance = self.model.probabilities(np.array([features(text, span) for span in free], dtype=float))
                passed += [(-c, span) for c, span in zip(chance, free) if c >= self.thresholds[span[1]]]
        return without_overlaps(passed)


def without_overlaps(scored: list[tuple[float, Span]]) -> list[Span]:
    """Spans that don't overlap, the lowest score first, then the longest."""
    kept: list[Span] = []
    group: list[tuple[float, int, Span]] = []
    edge = -1
    for score, span in sorted(scored, key=lambda item: item[1]) + [(0.0, (1 << 62, 0, 1 << 62))]:
        if span[0] >= edge:  # nothing from here on touches the spans before
            chosen: list[Span] = []
            for _, _, one in sorted(group):
                if not overlaps([(a, b) for a, _, b in chosen], one[0], one[2]):
                    chosen.append(one)
            kept += chosen
            group = []
        group.append((score, span[0] - span[2], span))
        edge = max(edge, span[2])
    return kept


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of the proposals in some texts, with whether each is a strict find."""
    for batch in batches:
        for text in batch.column(0).to_pylist():
            strict, refused = strict_spans(text)
            known = set(strict)
            for some in batched(proposals(text), AT_ONCE):
                some = [span for span in some if span in known or not overlaps(refused, span[0], span[2])]
                rows = [features(text, span) for span in some]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows, pa.list_(pa.float64())), pa.array([span in known for span in some])], ["row", "found"]
                    )


def train_judge(documents: DataFrame, training_spans: int = TRAINING_SPANS) -> Judge | None:
    """Trees that learn from at most ``training_spans`` proposals, dealt by a hash; None without examples of both kinds."""
    texts = documents.select("text").where(F.col("text").rlike("[0-9@]|at[)\\]]"))
    rows = texts.mapInArrow(examples, "row array<double>, found boolean")
    # Written first, so that the driver receives the sample and not each task's share of it.
    sample = staged(rows.orderBy(F.xxhash64("row"), "found").limit(training_spans), "examples").toPandas()
    labels = sample["found"].to_numpy(dtype=float)
    if len(set(labels)) < 2:
        return None
    rows = np.array(sample["row"].tolist())
    held_out = np.arange(len(rows)) % 3 == 0
    model = boost(rows[~held_out], labels[~held_out])
    calibrate(model, rows[held_out], labels[held_out])
    chance, truth = model.probabilities(rows[held_out]), labels[held_out]
    thresholds = np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        own = rows[held_out][:, kind] == 1
        order = np.argsort(-chance[own], kind="stable")
        right = np.cumsum(truth[own][order]) / np.arange(1, len(order) + 1)
        # A threshold takes all proposals of equal odds, and is never below even odds.
        last = np.append(np.diff(chance[own][order]) != 0, True)[: len(order)]
        fit = chance[own][order][last & (right >= RIGHT)]
        if len(fit):
            thresholds[kind] = max(fit.min(), 0.5)
    return Judge(model, thresholds)


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(documents: DataFrame, training_spans: int = TRAINING_SPANS) -> DataFrame:
    """Strict finds (``base``) and all finds (``spans``) in each text, as kind, start and end in characters.

    ``documents`` has doc_id and text; a null text is empty, other columns are ignored, and repeated rows are kept.
    Finds stand by start, then kind.  Where nothing can be learned, all finds are the strict ones.
    """
    judge = train_judge(documents, training_spans)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, every = [], []
            for text in batch.column(1).to_pylist():
                found = strict_spans(text or "")[0]
                strict.append(named(found))
                every.append(named(sorted(found + judge.more_spans(text or "", found))) if judge else strict[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, kind), pa.array(every, kind)], ["doc_id", "base", "spans"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, base {SPANS}, spans {SPANS}")

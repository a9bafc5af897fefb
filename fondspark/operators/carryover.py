"""What earlier edits of a record leave behind, as a short list of edits with the same effect.

Of all edits that write one part of a record, only a few still show: those that made the part, and the last one.  Such
lists combine in any grouping, so any number of edits can be summed up piece by piece, and the document as it stood
before an edit can be had without applying all edits before it.

Whether a document takes an edit is learned from the merge itself: each part is tried twice on the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions import jsonv
from fondspark.functions.cells import not_blank
from fondspark.operators.merge import PLAIN_NOTE_STEPS, access_mode, date_gate, extent_gate

Test = Callable[[Column], Column]


def _writes(cell: str) -> Test:
    return lambda edit: not_blank(edit[cell])


def _custom(cell: str) -> Test:
    return lambda edit: (access_mode(edit) == "custom") & not_blank(edit[cell])


#: Parts of a record: the edits that write them, the document's list that holds them, and cells that write them.
PARTS: dict[str, tuple[Test, str, dict[str, str]]] = {
    "title": (_writes("title"), "", {"title": "title"}),
    "extents": (
        lambda edit: extent_gate(edit, 1) | extent_gate(edit, 2), "extents",
        {"extent_number_1": "number", "extent_type_1": "type", "extent_portion_1": "portion"},
    ),
    "dates": (date_gate, "dates", {"date_expression": "expression", "date_type": "type", "date_label": "label"}),
    **{name: (_writes(cell), "notes", {cell: "text"}) for cell, name in PLAIN_NOTE_STEPS},
    "accessrestrict": (lambda edit: access_mode(edit) != "none", "notes", {"access_restrict": "text"}),
}

#: All sheet cells that belong to each part.
PART_CELLS: dict[str, list[str]] = {
    "title": ["title"],
    "extents": [name for name in SHEET_COLUMNS if name.startswith("extent_")],
    "dates": [name for name in SHEET_COLUMNS if name.startswith("date_")],
    **{name: [cell] for cell, name in PLAIN_NOTE_STEPS},
    "accessrestrict": [name for name in SHEET_COLUMNS if "access" in name or "restriction" in name],
}

#: Pieces of parts that one edit may set and leave the others as they are.
PIECES: list[tuple[str, Test]] = [
    *[(part, test) for part, (test, _, _) in PARTS.items()],
    ("extents", lambda edit: extent_gate(edit, 1)),
    ("extents", lambda edit: extent_gate(edit, 2)),
    ("accessrestrict", lambda edit: access_mode(edit) == "standard"),
    *[
        ("accessrestrict", _custom(cell))
        for cell in (
            "machine_actionable_restriction_type", "timebound_restriction_begin_date", "timebound_restriction_end_date",
        )
    ],
]


def parts_written(edit: Column) -> Column:
    """Names of the parts that an edit writes."""
    return F.array_compact(F.array(*[F.when(test(edit), F.lit(part)) for part, (test, _, _) in PARTS.items()]))


def trials() -> Column:
    """For each part, its name and two edits that write only that part, each with its own text."""

    def trial(cells: dict[str, str], turn: int) -> Column:
        texts = [F.lit(f"{cells[c]} {turn}" if c in cells else None).cast("string").alias(c) for c in SHEET_COLUMNS]
        return F.struct(F.lit("").alias("source_file"), F.lit(turn).cast("bigint").alias("row_no"), *texts)

    return F.array(*[
        F.struct(F.lit(part).alias("part"), F.lit(into).alias("into"), F.array(trial(cells, 0), trial(cells, 1)).alias("edits"))
        for part, (_, into, cells) in PARTS.items()
    ])


def list_size(document: Column, name: Column) -> Column:
    """Items of one of a document's lists."""
    fields = jsonv.as_object(jsonv.parse(document))
    return F.coalesce(F.size(jsonv.as_array(F.try_element_at(fields, name))), F.lit(0))


def first_takers(claims: Column) -> Column:
    """Places of the edits that come first to parts which a document takes once.

    ``claims`` are structs of a place and the parts wanted there, by place.  An edit that wants a part taken before is
    refused whole.
    """
    none = F.struct(F.expr("cast(array() as array<string>)").alias("taken"), F.expr("cast(array() as array<bigint>)").alias("places"))

    def claim(so_far: Column, wanted: Column) -> Column:
        both = F.struct(
            F.concat(so_far["taken"], wanted["parts"]).alias("taken"),
            F.concat(so_far["places"], F.array(wanted["place"])).alias("places"),
        )
        return F.when(F.arrays_overlap(so_far["taken"], wanted["parts"]), so_far).otherwise(both)

    return F.aggregate(claims, none, claim)["places"]


def still_showing(edits: Column, growing: Column) -> Column:
    """The edits that account for all that ``edits`` leave behind.

    Per piece these are the first two, since the second may still add to a list, and the last.  Of parts in ``growing``,
    to which each edit adds an item, all edits stay, as the document keeps all their items.
    """

    def of_piece(part: str, test: Test) -> Column:
        wrote = F.filter(edits, lambda edit: edit["accepted"] & test(edit))
        return jsonv.let(
            wrote,
            lambda some: F.when(F.array_contains(growing, part), some).otherwise(
                F.concat(F.slice(some, 1, 2), F.slice(some, -1, 1))
            ),
        )

    return F.array_sort(F.array_distinct(F.flatten(F.array(*[of_piece(part, test) for part, test in PIECES]))))

"""Checks that records hold what the rows of an update run asked for.

What rows ask for and what documents hold are both spelled as keys, so they meet in a plain join of short rows: a hot
record's document is read once, not once for each of its rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.functions.cells import not_blank
from fondspark.operators.common import global_rank
from fondspark.operators.edits import edit_struct
from fondspark.operators.merge import PLAIN_NOTE_STEPS, AccessNoteWording, access_mode, date_gate, extent_gate, standard_note_text

#: Keys of an extent and of a date in a document, with the sheet cells they come from; the first ones are never blank.
EXTENT_KEYS = {"number": "extent_number", "extent_type": "extent_type", "portion": "extent_portion", "container_summary": "extent_container_summary"}
DATE_KEYS = {"label": "date_label", "date_type": "date_type", "expression": "date_expression", "begin": "date_begin", "end": "date_end"}
ALWAYS = {"extents": 3, "dates": 2}
PART_NAMES = {"scope_content": "scope", "arrangement": "arrangement", "process_info": "process", "other_find_aid": "finding_aid"}
STANDARD = "the standard note"


def _spelled(kind: str, values: dict[str, Column]) -> Column:
    """A key that names its kind and its values; NULL values are left out."""
    return F.array_compact(F.array(F.lit(kind), *[F.concat(F.lit(f"{name}="), value) for name, value in values.items()]))


def asked(edit: Column) -> Column:
    """The parts that an edit writes, each with the key that the document must hold."""

    def cells(names: dict[str, str], suffix: str = "") -> dict[str, Column]:
        found = {key: edit[cell + suffix] for key, cell in names.items()}
        return {key: F.when(not_blank(cell), cell) for key, cell in found.items()}

    mode = access_mode(edit)
    parts = [
        ("title", not_blank(edit["title"]), _spelled("title", {"text": edit["title"]})),
        *[(f"extent{k}", extent_gate(edit, k), _spelled("extents", cells(EXTENT_KEYS, f"_{k}"))) for k in (1, 2)],
        ("date", date_gate(edit), _spelled("dates", cells(DATE_KEYS))),
        *[(PART_NAMES[cell], not_blank(edit[cell]), _spelled(kind, {"text": edit[cell]})) for cell, kind in PLAIN_NOTE_STEPS],
        ("access", mode == "custom", _spelled("accessrestrict", {"text": edit["access_restrict"]})),
        ("access", mode == "standard", _spelled(STANDARD, {})),
    ]
    return F.array_compact(F.array(*[F.when(test, F.struct(F.lit(part).alias("part"), key.alias("key"))) for part, test, key in parts]))


def held(document: Column, request_title: Column, wording: AccessNoteWording) -> Column:
    """Every key that a document holds; an extent or date counts with and without each cell that may be blank."""
    fields = jsonv.as_object(jsonv.parse(document))

    def items(name: str, keys: dict[str, str]) -> Column:
        always, optional = list(keys)[: ALWAYS[name]], list(keys)[ALWAYS[name] :]
        choices = [always + list(some) for n in range(len(optional) + 1) for some in combinations(optional, n)]

        def spellings(item: Column) -> Column:
            values = {key: jsonv.as_string(F.try_variant_get(item, f"$.{key}", "variant")) for key in keys}
            whole = [F.when(F.forall(F.array(*[values[k] for k in some]), lambda v: v.isNotNull()), _spelled(name, {k: values[k] for k in some})) for some in choices]
            return F.array_compact(F.array(*whole))

        found = F.coalesce(jsonv.as_array(F.try_element_at(fields, F.lit(name))), F.expr("cast(array() as array<variant>)"))
        return F.flatten(F.transform(found, spellings))

    def note_keys(note: Column) -> Column:
        kind = jsonv.as_string(F.try_variant_get(note, "$.type", "variant"))
        text = jsonv.as_string(F.try_variant_get(note, "$.subnotes[0].content", "variant"))
        standard = (kind == "accessrestrict") & (text == standard_note_text(request_title, wording))
        own = F.when(kind.isNotNull() & text.isNotNull(), F.array(kind, F.concat(F.lit("text="), text)))
        return F.array_compact(F.array(own, F.when(standard, _spelled(STANDARD, {}))))

    notes = F.coalesce(jsonv.as_array(F.try_element_at(fields, F.lit("notes"))), F.expr("cast(array() as array<variant>)"))
    title = jsonv.as_string(F.try_element_at(fields, F.lit("title")))
    titles = F.array_compact(F.array(F.when(title.isNotNull(), _spelled("title", {"text": title}))))
    return F.array_distinct(F.concat(titles, items("extents", EXTENT_KEYS), items("dates", DATE_KEYS), F.flatten(F.transform(notes, note_keys))))


def verify_edits(updates: DataFrame, outcomes: DataFrame, folded: DataFrame,
                 wording: AccessNoteWording = AccessNoteWording()) -> DataFrame:
    """One row per accepted update row and part that it writes: whether the record holds it after the run.

    ``later_rows`` counts the later accepted rows of the same record.  They are numbered in one order over all tasks, so
    a record named by most rows isn't counted in one task.
    """
    accepted = outcomes.where(F.col("status").isin("updated", "unchanged")).select("source_file", "row_no")
    rows = updates.join(accepted, ["source_file", "row_no"]).select(
        "source_file", "row_no", F.col("archival_object_uri").alias("uri"), asked(edit_struct()).alias("_asked"))
    ranked = global_rank(rows, [F.col("uri"), F.col("source_file"), F.col("row_no")], "_rank")
    last = ranked.groupBy("uri").agg(F.max("_rank").alias("_last"))
    parts = ranked.join(last, "uri").select(
        "source_file", "row_no", "uri", (F.col("_last") - F.col("_rank")).alias("later_rows"), F.inline("_asked"))
    document = F.when(F.col("changed"), F.col("new_json")).otherwise(F.col("json"))
    keys = folded.where("final").select("uri", F.explode(held(document, F.col("request_title"), wording)).alias("key"), F.lit(True).alias("held"))
    found = parts.join(keys, ["uri", "key"], "left")
    return found.select("source_file", "row_no", "part", "uri", F.coalesce("held", F.lit(False)).alias("held"), "later_rows")

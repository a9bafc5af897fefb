"""Merging one edit row into one record document, as Spark column expressions.

A document is held as ``map<string, variant>`` (its top-level object).  Each
merge step maps a state ``struct<ok, doc, reason>`` to a new state; a failed
step sets ``ok`` false and later steps leave the state alone, so a rejected row
changes nothing.  Steps run in the fixed order title, extents, date, the four
plain notes (scope, arrangement, processing, finding aid) and the access note;
appended notes therefore follow that order.

Every step binds its input state once with :func:`jsonv.let`, keeping the
expression tree linear in the number of steps.

``corrected=True`` fixes four known defects of the original merge: equal dates
are not appended again, a note text already present among several notes of its
type is not appended again, a single existing access note takes the row's own
restriction type and dates, and a blank restriction type is left out instead of
being written as ``['']``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.functions.cells import blank_to_empty, not_blank

STATE = "struct<ok:boolean,doc:map<string,variant>,reason:string>"

# The restriction type given to standard access notes and forced onto a single
# existing access note edited in place.
STANDARD_RESTRICTION_TYPE = "RestrictedFragileSpecColl"

# Plain note cells in merge order, with the note type each one writes.
PLAIN_NOTE_STEPS = (
    ("scope_content", "scopecontent"),
    ("arrangement", "arrangement"),
    ("process_info", "processinfo"),
    ("other_find_aid", "otherfindaid"),
)


@dataclass(frozen=True)
class AccessNoteWording:
    """Wording of the standard access note and its request link."""

    notice: str = (
        "As a preservation measure, original materials may not be used. "
        "Digital access copies must be provided for use."
    )
    unit: str = "the archives"
    address: str = "access@example.org"
    subject: str = "Digital Copy Request"


def v(c: Column) -> Column:
    return c.cast("variant")


def vs(text: str) -> Column:
    return F.lit(text).cast("variant")


def empty_object_map() -> Column:
    return F.expr("cast(map() as map<string,variant>)")


def state(ok: Column, doc: Column, reason: Column) -> Column:
    return F.struct(ok.alias("ok"), doc.alias("doc"), reason.alias("reason"))


def start(doc_text: Column) -> Column:
    """Initial state from JSON text: fails when the text is not a JSON object."""
    m = jsonv.as_object(jsonv.parse(doc_text))
    return state(m.isNotNull(), m, F.when(m.isNull(), F.lit("document is not a JSON object")))


def _step(s: Column, applies: Column, fail: Column, reason: str, new_doc: Column) -> Column:
    """Shared shape of a step: skip when not applicable or already failed."""
    active = s["ok"] & F.coalesce(applies, F.lit(False))
    failed = active & F.coalesce(fail, F.lit(False))
    return (
        F.when(failed, state(F.lit(False), s["doc"], F.lit(reason)))
        .when(active, state(F.lit(True), new_doc, F.lit(None).cast("string")))
        .otherwise(s)
    )


# -- title -------------------------------------------------------------------


def title_step(s: Column, e: Column) -> Column:
    """A non-blank title cell overwrites the title, a single space included."""
    return _step(s, not_blank(e["title"]), F.lit(False), "", jsonv.with_keys(s["doc"], {"title": v(e["title"])}))


# -- extents -----------------------------------------------------------------


def extent_gate(e: Column, k: int) -> Column:
    return not_blank(e[f"extent_number_{k}"]) & not_blank(e[f"extent_type_{k}"]) & not_blank(e[f"extent_portion_{k}"])


def new_extent(e: Column, k: int) -> Column:
    summary = e[f"extent_container_summary_{k}"]
    return jsonv.build_object([
        ("jsonmodel_type", vs("extent")),
        ("number", v(e[f"extent_number_{k}"])),
        ("portion", v(e[f"extent_portion_{k}"])),
        ("extent_type", v(e[f"extent_type_{k}"])),
        ("container_summary", F.when(not_blank(summary), v(summary))),
    ])


def merged_extents(items: Column, e: Column) -> Column:
    """Slot 1 replaces element 0 (or lands in an empty list); slot 2 then replaces
    element 1 of a longer list, or is appended to a list of zero or one."""
    g1, g2 = extent_gate(e, 1), extent_gate(e, 2)
    after1 = F.when(
        g1, F.when(F.size(items) == 0, F.array(new_extent(e, 1))).otherwise(jsonv.set_at(items, 0, new_extent(e, 1)))
    ).otherwise(items)
    return jsonv.let(
        after1,
        lambda a: F.when(
            g2,
            F.when(F.size(a) <= 1, F.concat(a, F.array(new_extent(e, 2)))).otherwise(jsonv.set_at(a, 1, new_extent(e, 2))),
        ).otherwise(a),
    )


def extents_step(s: Column, e: Column) -> Column:
    items = jsonv.as_array(s["doc"].getItem("extents"))
    return _step(
        s,
        extent_gate(e, 1) | extent_gate(e, 2),
        items.isNull(),
        "extents is absent or not a list",
        jsonv.with_keys(s["doc"], {"extents": jsonv.array_variant(merged_extents(items, e))}),
    )


# -- date --------------------------------------------------------------------


def date_gate(e: Column) -> Column:
    return not_blank(e["date_label"]) & not_blank(e["date_type"])


def new_date(e: Column) -> Column:
    return jsonv.build_object([
        ("jsonmodel_type", vs("date")),
        ("expression", v(blank_to_empty(e["date_expression"]))),
        ("begin", v(blank_to_empty(e["date_begin"]))),
        ("date_type", v(e["date_type"])),
        ("label", v(e["date_label"])),
        ("end", F.when(not_blank(e["date_end"]), v(e["date_end"]))),
    ])


def merged_dates(items: Column, e: Column, corrected: bool) -> Column:
    """With 0 or 1 dates the list becomes [new]; with more the new date is appended."""
    return jsonv.let(new_date(e), lambda d: _merged_dates(items, d, corrected))


def _merged_dates(items: Column, d: Column, corrected: bool) -> Column:
    merged = F.when(F.size(items) <= 1, F.array(d)).otherwise(F.concat(items, F.array(d)))
    if corrected:
        dup = F.exists(items, lambda x: jsonv.canonical(x) == jsonv.canonical(d))
        return F.when(dup, items).otherwise(merged)
    return merged


def date_step(s: Column, e: Column, corrected: bool = False) -> Column:
    items = jsonv.as_array(s["doc"].getItem("dates"))
    return _step(
        s,
        date_gate(e),
        items.isNull(),
        "dates is absent or not a list",
        jsonv.with_keys(s["doc"], {"dates": jsonv.array_variant(merged_dates(items, e, corrected))}),
    )


# -- notes -------------------------------------------------------------------


def note_type_of(n: Column) -> Column:
    return jsonv.as_string(F.try_variant_get(n, "$.type", "variant"))


def has_first_subnote(n: Column) -> Column:
    return F.coalesce(jsonv.is_object(F.try_variant_get(n, "$.subnotes[0]", "variant")), F.lit(False)) & jsonv.is_array(
        F.try_variant_get(n, "$.subnotes", "variant")
    )


def text_subnotes(text: Column) -> Column:
    sub = jsonv.build_object([("jsonmodel_type", vs("note_text")), ("content", v(text)), ("publish", v(F.lit(True)))])
    return jsonv.array_variant(F.array(sub))


def new_note(note_type: str, text: Column, rights: Column | None = None) -> Column:
    pairs = [
        ("jsonmodel_type", vs("note_multipart")),
        ("type", vs(note_type)),
        ("publish", v(F.lit(True))),
        ("subnotes", text_subnotes(text)),
    ]
    if rights is not None:
        pairs.append(("rights_restriction", rights))
    return jsonv.build_object(pairs)


def with_first_content(n: Column, text: Column) -> Column:
    """The note with ``subnotes[0].content`` set to ``text``; everything else kept."""
    nm = jsonv.as_object(n)
    subs = jsonv.as_array(nm.getItem("subnotes"))
    first = jsonv.as_object(F.get(subs, 0))
    new_first = jsonv.obj(jsonv.with_keys(first, {"content": v(text)}))
    return jsonv.with_keys(nm, {"subnotes": jsonv.array_variant(jsonv.set_at(subs, 0, new_first))})


def _note_failures(items: Column, matches: Column, matched_ok: Column) -> tuple[Column, Column]:
    """(fail, reason) for a note upsert over ``items`` with ``matches`` notes of the type."""
    non_object = F.exists(items, lambda n: jsonv.as_object(n).isNull())
    untyped = F.exists(items, lambda n: ~F.coalesce(F.map_contains_key(jsonv.as_object(n), "type"), F.lit(False)))
    fail = items.isNull() | non_object | ((matches == 1) & (untyped | ~matched_ok))
    reason = (
        F.when(items.isNull(), F.lit("notes is absent or not a list"))
        .when(non_object, F.lit("a note is not an object"))
        .when(untyped, F.lit("a note has no type"))
        .otherwise(F.lit("the matching note has no first subnote"))
    )
    return fail, reason


def _notes(s: Column, applies: Column) -> Column:
    """The document's notes, read only when the step will use them."""
    return F.when(s["ok"] & F.coalesce(applies, F.lit(False)), jsonv.as_array(s["doc"].getItem("notes")))


def _has_text(notes: Column, text: Column) -> Column:
    """Whether one of the notes already has ``text`` as its first content."""
    content = "$.subnotes[0].content"
    return F.exists(
        notes, lambda n: F.coalesce(jsonv.as_string(F.try_variant_get(n, content, "variant")) == text, F.lit(False))
    )


def upsert_note(s: Column, note_type: str, text: Column, applies: Column, corrected: bool = False) -> Column:
    """Create the note, edit the only one of its type, or append beside several."""

    def body(items: Column) -> Column:
        def is_match(n: Column) -> Column:
            return F.coalesce(note_type_of(n) == note_type, F.lit(False))

        matches = F.size(F.filter(items, is_match))
        matched_ok = F.forall(F.filter(items, is_match), has_first_subnote)
        fail, reason = _note_failures(items, matches, matched_ok)
        edited = F.transform(items, lambda n: F.when(is_match(n), jsonv.obj(with_first_content(n, text))).otherwise(n))
        appended = F.concat(items, F.array(new_note(note_type, text)))
        merged = F.when(matches == 1, edited).otherwise(appended)
        if corrected:
            merged = F.when((matches >= 2) & _has_text(F.filter(items, is_match), text), items).otherwise(merged)
        new_doc = jsonv.with_keys(s["doc"], {"notes": jsonv.array_variant(merged)})
        active = s["ok"] & F.coalesce(applies, F.lit(False))
        return (
            F.when(active & F.coalesce(fail, F.lit(False)), state(F.lit(False), s["doc"], reason))
            .when(active, state(F.lit(True), new_doc, F.lit(None).cast("string")))
            .otherwise(s)
        )

    return jsonv.let(_notes(s, applies), body)


def _note_upsert_for(e: Column, cell: str, note_type: str, corrected: bool):
    def run(st: Column) -> Column:
        return upsert_note(st, note_type, e[cell], not_blank(e[cell]), corrected)

    return run


def plain_notes_step(s: Column, e: Column, corrected: bool = False) -> Column:
    out = s
    for cell, note_type in PLAIN_NOTE_STEPS:
        out = jsonv.let(out, _note_upsert_for(e, cell, note_type, corrected))
    return out


# -- access note -------------------------------------------------------------


def standard_note_text(request_title: Column, wording: AccessNoteWording = AccessNoteWording()) -> Column:
    """The standard access text; the mail subject gains ': <title>' when a title is known."""
    suffix = F.coalesce(F.concat(F.lit(": "), request_title), F.lit(""))
    return F.concat(
        F.lit(f'{wording.notice} Contact {wording.unit} at <ref actuate="onRequest" show="new" href="mailto:'
              f'{wording.address}?subject={wording.subject}'),
        suffix,
        F.lit(f'">{wording.address}</ref> to request access'),
    )


def access_mode(e: Column) -> Column:
    """'standard' for a flag of exactly 'Y', else 'custom' with text, else 'none'."""
    return (
        F.when(F.coalesce(e["use_standard_access_note"] == "Y", F.lit(False)), F.lit("standard"))
        .when(not_blank(e["access_restrict"]), F.lit("custom"))
        .otherwise(F.lit("none"))
    )


def access_step(s: Column, e: Column, request_title: Column, corrected: bool = False,
                wording: AccessNoteWording = AccessNoteWording()) -> Column:
    mode = access_mode(e)
    standard = mode == "standard"
    text = F.when(standard, standard_note_text(request_title, wording)).otherwise(e["access_restrict"])
    type_cell = e["machine_actionable_restriction_type"]
    begin_cell, end_cell = e["timebound_restriction_begin_date"], e["timebound_restriction_end_date"]
    std_types = jsonv.array_variant(F.array(vs(STANDARD_RESTRICTION_TYPE)))
    custom_types = jsonv.array_variant(F.array(v(blank_to_empty(type_cell))))
    if corrected:
        custom_types = F.when(not_blank(type_cell), custom_types)
    new_rights = jsonv.build_object([
        ("begin", F.when(~standard & not_blank(begin_cell), v(begin_cell))),
        ("end", F.when(~standard & not_blank(end_cell), v(end_cell))),
        ("local_access_restriction_type", F.when(standard, std_types).otherwise(custom_types)),
    ])

    def patched_rights(nm: Column) -> Column:
        rr = F.coalesce(jsonv.as_object(nm.getItem("rights_restriction")), empty_object_map())
        if not corrected:
            return jsonv.obj(jsonv.with_keys(rr, {"local_access_restriction_type": std_types}))
        updates = {
            "local_access_restriction_type": F.when(standard, std_types).otherwise(
                F.when(not_blank(type_cell), custom_types).otherwise(rr.getItem("local_access_restriction_type"))
            ),
            "begin": F.when(~standard & not_blank(begin_cell), v(begin_cell)).otherwise(rr.getItem("begin")),
            "end": F.when(~standard & not_blank(end_cell), v(end_cell)).otherwise(rr.getItem("end")),
        }
        merged = jsonv.with_keys(rr, updates)
        return jsonv.obj(F.map_filter(merged, lambda k, x: x.isNotNull()))

    def body(items: Column) -> Column:
        def is_match(n: Column) -> Column:
            return F.coalesce(note_type_of(n) == "accessrestrict", F.lit(False))

        matches = F.size(F.filter(items, is_match))
        matched_ok = F.forall(F.filter(items, is_match), has_first_subnote)
        bad_rights = F.exists(
            F.filter(items, is_match),
            lambda n: F.map_contains_key(jsonv.as_object(n), "rights_restriction")
            & jsonv.as_object(F.try_variant_get(n, "$.rights_restriction", "variant")).isNull(),
        )
        base_fail, base_reason = _note_failures(items, matches, matched_ok)
        fail = base_fail | ((matches == 1) & F.coalesce(bad_rights, F.lit(False)))
        reason = F.when(F.coalesce(base_fail, F.lit(True)), base_reason).otherwise(
            F.lit("rights_restriction is not an object")
        )

        def edit_one(n: Column) -> Column:
            nm = with_first_content(n, text)
            return jsonv.obj(jsonv.with_keys(nm, {"rights_restriction": patched_rights(jsonv.as_object(n))}))

        edited = F.transform(items, lambda n: F.when(is_match(n), edit_one(n)).otherwise(n))
        appended = F.concat(items, F.array(new_note("accessrestrict", text, new_rights)))
        merged = F.when(matches == 1, edited).otherwise(appended)
        if corrected:
            merged = F.when((matches >= 2) & _has_text(F.filter(items, is_match), text), items).otherwise(merged)
        new_doc = jsonv.with_keys(s["doc"], {"notes": jsonv.array_variant(merged)})
        active = s["ok"] & (mode != "none")
        return (
            F.when(active & F.coalesce(fail, F.lit(False)), state(F.lit(False), s["doc"], reason))
            .when(active, state(F.lit(True), new_doc, F.lit(None).cast("string")))
            .otherwise(s)
        )

    return jsonv.let(_notes(s, mode != "none"), body)


# -- the whole edit ----------------------------------------------------------


def apply_edit(s: Column, e: Column, request_title: Column, corrected: bool = False,
               wording: AccessNoteWording = AccessNoteWording()) -> Column:
    """All steps in order over state ``s`` for edit row struct ``e``."""
    out = jsonv.let(s, lambda x: title_step(x, e))
    out = jsonv.let(out, lambda x: extents_step(x, e))
    out = jsonv.let(out, lambda x: date_step(x, e, corrected))
    out = jsonv.let(out, lambda x: plain_notes_step(x, e, corrected))
    out = jsonv.let(out, lambda x: access_step(x, e, request_title, corrected, wording))
    return out


def document_text(doc_map: Column) -> Column:
    """JSON text of a document map (keys sorted)."""
    return F.to_json(jsonv.obj(doc_map))


def new_record(e: Column) -> Column:
    """The skeleton document a create row starts from (as a document map)."""
    def ref(c: str) -> Column:
        return jsonv.build_object([("ref", v(blank_to_empty(e[c])))])

    empty = jsonv.array_variant(F.expr("cast(array() as array<variant>)"))
    return F.create_map(
        F.lit("jsonmodel_type"), vs("archival_object"),
        F.lit("publish"), v(F.lit(True)),
        F.lit("resource"), ref("resource"),
        F.lit("repository"), ref("repository"),
        F.lit("parent"), ref("archival_object_uri"),
        F.lit("level"), vs("file"),
        F.lit("extents"), empty,
        F.lit("instances"), empty,
        F.lit("dates"), empty,
        F.lit("notes"), empty,
    )

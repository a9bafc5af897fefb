"""Reports that pick what to edit, and the check of a finished run, against plain versions over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from fondspark import SHEET_COLUMNS
from fondspark import entrypoints as ep
from fondspark.sources.catalogue import Catalogue


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request) -> str:
    path = f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def rows_of(spark, tables, name):
    return getattr(Catalogue(spark, tables), name).collect()


def note_words(data: bytes) -> set[str]:
    try:
        note = json.loads(data.decode())
    except ValueError:
        return set()
    texts = []
    for holder in [note, *(note.get("subnotes") or [] if isinstance(note, dict) else [])]:
        content = holder.get("content") if isinstance(holder, dict) else None
        texts += [t for t in (content if isinstance(content, list) else [content]) if isinstance(t, str)]
    return set(re.findall(r"\w+", " ".join(texts).lower().replace("_", " ")))


def test_note_search(spark, tables):
    found = {r.id: r.note_ids for r in ep.note_text_search(spark, tables).collect()}
    want = defaultdict(list)
    ids = {r.id for r in rows_of(spark, tables, "archival_object")}
    for row in rows_of(spark, tables, "note"):
        if row.archival_object_id in ids and {"interview", "audio"} <= note_words(row.notes or b""):
            want[row.archival_object_id].append(row.id)
    assert found and found == {k: sorted(v) for k, v in want.items()}
    assert ep.note_text_search(spark, tables, ("AUDIO", "interview")).count() == len(found)


def test_repeated_creates(spark, tables):
    found = {tuple(r) for r in ep.repeated_create_rows(spark, tables).collect()}
    sets = defaultdict(list)
    for r in rows_of(spark, tables, "bulk_edit_row"):
        if "create" in (r.source_file or ""):
            sets[tuple(r[c] or "" for c in SHEET_COLUMNS)].append((r.source_file, r.row_no))
    uri, title = SHEET_COLUMNS.index("archival_object_uri"), SHEET_COLUMNS.index("title")
    assert found == {(*min(at), len(at), len({f for f, _ in at}), c[uri], c[title]) for c, at in sets.items() if len(at) > 1}


def test_holdings(spark, tables):
    values = {r.id: r.value for r in rows_of(spark, tables, "enumeration_value")}
    files = {r.id: r.root_record_id for r in rows_of(spark, tables, "archival_object") if values.get(r.level_id) == "file"}
    totals, counts, bad = Counter(), Counter(), Counter()
    for r in rows_of(spark, tables, "extent"):
        if r.archival_object_id in files:
            key = files[r.archival_object_id], r.extent_type_id
            number = (r.number or "").strip().replace(",", "")
            readable = re.fullmatch(r"[0-9]+(\.[0-9]+)?", number)
            counts[key] += 1
            bad[key] += not readable
            totals[key] += Decimal(number) if readable else 0
    found = {(r.root_record_id, r.extent_type_id): (r.extent_type, r.n_extents, r.total, r.n_unreadable) for r in ep.holdings_by_unit(spark, tables).collect()}
    assert found == {k: (values.get(k[1]), n, float(totals[k]), bad[k]) for k, n in counts.items()}


def test_publish_flags(spark, tables):
    objects = {r.id: r for r in rows_of(spark, tables, "archival_object")}
    notes = Counter(r.archival_object_id for r in rows_of(spark, tables, "note") if r.publish is False)
    want = set()
    for key, row in objects.items():
        seen, at, hidden = {key}, row.parent_id, None
        while at in objects and at not in seen and hidden is None:
            seen.add(at)
            hidden = at if objects[at].publish is False else None
            at = objects[at].parent_id
        if row.publish and (hidden or notes[key]):
            want.add((key, f"/repositories/{row.repo_id}/archival_objects/{key}", hidden, notes[key]))
    assert {tuple(r) for r in ep.publish_flag_audit(spark, tables).collect()} == want


def test_finished_runs_hold_what_was_asked_last(spark, tables_small):
    found = ep.verify_edit_run(spark, tables_small).cache()
    assert found.where("later_rows = 0").count() > 0 and found.where("later_rows = 0 and not held").count() == 0
    # Titles by hand: the last accepted row that sets one wins.
    last = {}
    for r in sorted(found.where("part = 'title'").collect(), key=lambda r: -r.later_rows):
        last[r.uri] = r
    titles = {(r.source_file, r.row_no): r.title for r in rows_of(spark, tables_small, "bulk_edit_row")}
    for r in found.where("part = 'title'").collect():
        winner = last[r.uri]
        assert r.held == (titles[r.source_file, r.row_no] == titles[winner.source_file, winner.row_no])


def test_finding_aids(spark, tables):
    objects = {r.id: r for r in rows_of(spark, tables, "archival_object")}
    below, tops = defaultdict(list), defaultdict(list)
    for key, row in objects.items():
        parent = objects.get(row.parent_id)
        inside = parent and parent.root_record_id == row.root_record_id
        (below[row.parent_id] if inside else tops[row.root_record_id]).append(key)
    want = set()
    for root, first in tops.items():
        line, stack = 0, [(key, 0) for key in sorted(first, key=lambda k: (objects[k].position, k), reverse=True)]
        while stack:
            key, depth = stack.pop()
            if objects[key].publish:
                want.add((key, root, line, depth, objects[key].title))
                line += 1
                stack += [(k, depth + 1) for k in sorted(below[key], key=lambda k: (objects[k].position, k), reverse=True)]
    assert {tuple(r) for r in ep.finding_aid_listing(spark, tables).collect()} == want


def calendar_days(text):
    """First and last day that a text names, or nothing."""
    if not re.fullmatch(r"\d{4}(-\d{2}){0,2}", text or ""):
        return None, None
    try:
        year, month, day = (*map(int, text.split("-")), None, None)[:3]
        first = dt.date(year, month or 1, day or 1)
        following = first + dt.timedelta(1) if day else dt.date(year + (month or 12) // 12, (month or 12) % 12 + 1, 1)
        return first, following - dt.timedelta(1)
    except ValueError:
        return None, None


def test_effective_access(spark, tables):
    as_of, own = dt.date(2025, 1, 1), defaultdict(dict)
    for r in ep.restriction_index(spark, tables).collect():
        first, last = calendar_days(r.begin)[0], calendar_days(r.end)[1]
        if (first is None or first <= as_of) and (last is None or last >= as_of):
            own[r.archival_object_id][r.note_id] = last
    objects, want = {r.id: r.parent_id for r in rows_of(spark, tables, "archival_object")}, {}
    for key in objects:
        notes, seen, at = {}, set(), key
        while at in objects and at not in seen:
            seen.add(at)
            notes |= own.get(at, {})
            at = objects[at]
        if notes:
            want[key] = (sorted(notes), key not in own, None if None in notes.values() else max(notes.values()))
    assert want and {r.id: tuple(r)[1:] for r in ep.effective_access(spark, tables).collect()} == want

"""Jobs without a SQL statement, checked against a plain Python version over the same tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from fondspark import SHEET_COLUMNS
from fondspark import entrypoints as ep


def table_dirs(root: str) -> list[str]:
    dirs = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


@pytest.fixture(scope="module", params=table_dirs(os.environ["TEST_DATA_DIR"]), ids=lambda p: os.path.basename(p))
def tables(request) -> str:
    return request.param


def repaired_text(value: str) -> str | None:
    if not any(ord(c) > 0x7F for c in value) or any(ord(c) > 0xFF for c in value):
        return None
    try:
        return value.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_detect_mojibake(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    rows = Catalogue(spark, tables).edit_row.select("source_file", "row_no", *SHEET_COLUMNS).collect()
    want = Counter()
    for r in rows:
        for c in SHEET_COLUMNS:
            v = r[c]
            fixed = repaired_text(v) if v is not None else None
            if fixed is not None:
                want[(r.source_file, r.row_no, c, v, fixed)] += 1
    got = Counter(tuple(r) for r in ep.detect_mojibake(spark, tables)
                  .select("source_file", "row_no", "column", "value", "repaired").collect())
    assert got == want


def test_title_range(spark, tables):
    refs: dict[str, list] = {}
    for r in ep.lookup_digital_objects(spark, tables).collect():
        refs.setdefault(r.uri, []).append(r)
    want = {}
    for uri, rs in refs.items():
        if len(rs) == 1:
            title = rs[0].title if rs[0].found else None
        elif any(not x.found or x.title is None for x in rs):
            title = None
        else:
            titles = [x.title for x in rs]
            title = f"{min(titles)}-{max(titles)}"
        want[uri] = (len(rs), title)
    got = {r.uri: (r.n_refs, r.do_title) for r in ep.title_range(spark, tables).collect()}
    assert got == want


def test_oversized_cells(spark, tables):
    want = Counter()
    for r in ep.export_edit_sheet(spark, tables).collect():
        for c in SHEET_COLUMNS:
            v = r[c]
            if v is None:
                continue
            nb, nc = len(v.encode("utf-8")), len(v)
            if nb > 1024 or nc > 32767:
                want[(r.archival_object_uri, c, nb, nc, nb > 1024, nc > 32767)] += 1
    cols = ["archival_object_uri", "column", "n_bytes", "n_chars", "over_report", "over_sheet"]
    got = Counter(tuple(r) for r in ep.oversized_cells(spark, tables).select(*cols).collect())
    assert got == want


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_restore_gives_back_records_before_the_run(spark, tables):
    before = {r.uri: r.json for r in ep.refresh_record_snapshot_job(spark, tables).collect()}
    restored = ep.restore_from_backup(spark, tables).collect()
    assert {r.uri for r in restored} == set(before)
    for r in restored:
        assert r.json == before[r.uri] or parsed(r.json) == parsed(before[r.uri]), r.uri


def test_dangling_digital_objects(spark, tables):
    import re

    pattern = re.compile(r"/repositories/(\d+)/digital_objects/(\d+)")
    want = Counter()
    for r in ep.lookup_digital_objects(spark, tables).where("NOT found").collect():
        m = pattern.fullmatch(r.ref) if r.ref is not None else None
        want[(r.uri, r.pos, r.ref, int(m.group(1)) if m else None, int(m.group(2)) if m else None)] += 1
    got = Counter(tuple(r) for r in ep.dangling_digital_objects(spark, tables)
                  .select("uri", "pos", "ref", "repo_id", "id").collect())
    assert got == want


def test_validate_create_parents(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    docs = {r.uri: parsed(r.json) for r in ep.refresh_record_snapshot_job(spark, tables).where("valid").collect()}
    rows = Catalogue(spark, tables).edit_row.where("source_file LIKE '%create%'").collect()

    def ref(doc, key):
        v = doc.get(key)
        return v.get("ref") if isinstance(v, dict) else None

    want = Counter()
    for r in rows:
        doc = docs.get(r.archival_object_uri)
        if doc is None:
            want[(r.source_file, r.row_no, r.archival_object_uri, False, None, None, None)] += 1
            continue
        level = doc.get("level")
        want[(r.source_file, r.row_no, r.archival_object_uri, True, level if isinstance(level, str) else None,
              ref(doc, "resource") == r.resource and r.resource is not None,
              ref(doc, "repository") == r.repository and r.repository is not None)] += 1
    cols = ["source_file", "row_no", "parent_uri", "parent_found", "parent_level", "same_resource", "same_repository"]
    got = Counter(tuple(r) for r in ep.validate_create_parents(spark, tables).select(*cols).collect())
    assert got == want


def last_day_of(end):
    import calendar
    import datetime as dt
    import re

    if end is None:
        return None
    try:
        if re.fullmatch(r"\d{4}", end):
            return dt.date(int(end), 12, 31)
        if re.fullmatch(r"\d{4}-\d{2}", end):
            y, m = int(end[:4]), int(end[5:])
            return dt.date(y, m, calendar.monthrange(y, m)[1])
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", end):
            return dt.date(int(end[:4]), int(end[5:7]), int(end[8:]))
    except ValueError:
        return None
    return None


def test_restriction_expiry(spark, tables):
    import datetime as dt

    notes: dict[int, list] = {}
    for r in ep.restriction_index(spark, tables).collect():
        notes.setdefault(r.note_id, []).append(r)
    want = {}
    for note_id, rs in notes.items():
        rs.sort(key=lambda x: x.pos)
        day = last_day_of(rs[0].end)
        if day is not None and day < dt.date(2025, 1, 1):
            want[note_id] = (rs[0].archival_object_id, rs[0].end, day, [x.restriction_type for x in rs])
    got = {r.note_id: (r.archival_object_id, r.end, r.last_day, list(r.types))
           for r in ep.restriction_expiry(spark, tables).collect()}
    assert got == want


# Code points with the Unicode White_Space property.
WHITE_SPACE = set(
    [chr(c) for c in range(0x09, 0x0E)] + ["\u0020", "\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)] + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def blank(v):
    return v is None or v == ""


def lint_row(r):
    out = []
    for c in SHEET_COLUMNS:
        v = r[c]
        if blank(v):
            continue
        if all(ch in WHITE_SPACE for ch in v):
            out.append((c, "whitespace_only", v))
        elif v[0] in WHITE_SPACE or v[-1] in WHITE_SPACE:
            out.append((c, "padded", v))
    flag = r["use_standard_access_note"]
    if not blank(flag) and flag != "Y":
        out.append(("use_standard_access_note", "flag_not_y", flag))
    groups = {
        "extent_1": ("extent_number_1", "extent_type_1", "extent_portion_1"),
        "extent_2": ("extent_number_2", "extent_type_2", "extent_portion_2"),
        "date": ("date_label", "date_type"),
    }
    for name, cells in groups.items():
        filled = [not blank(r[c]) for c in cells]
        if any(filled) and not all(filled):
            out.append((name, "partial_group", None))
    access = ("machine_actionable_restriction_type", "timebound_restriction_begin_date", "timebound_restriction_end_date")
    if any(not blank(r[c]) for c in access) and blank(r["access_restrict"]) and flag != "Y":
        out.append(("access", "ignored_access_cells", None))
    return out


def test_lint_edit_sheet(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    want = Counter()
    for r in Catalogue(spark, tables).edit_row.collect():
        for column, issue, value in lint_row(r):
            want[(r.source_file, r.row_no, column, issue, value)] += 1
    cols = ["source_file", "row_no", "column", "issue", "value"]
    got = Counter(tuple(r) for r in ep.lint_edit_sheet(spark, tables).select(*cols).collect())
    assert got == want


def note_problem(raw: bytes):
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if not isinstance(doc.get("type"), str):
        return "no_type"
    subs = doc.get("subnotes")
    if doc.get("jsonmodel_type") == "note_multipart" and (not isinstance(subs, list) or not subs):
        return "no_first_subnote"
    return None


def test_note_json_errors(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    want = Counter()
    for r in Catalogue(spark, tables).note.select("id", "archival_object_id", "notes").collect():
        problem = note_problem(r.notes)
        if problem is not None:
            want[(r.id, r.archival_object_id, problem)] += 1
    got = Counter(tuple(r) for r in ep.note_json_errors(spark, tables)
                  .select("id", "archival_object_id", "problem").collect())
    assert got == want


def route(source_file):
    if "create" in source_file:
        return "create"
    return "update" if "update" in source_file else "error"


def test_backup_records(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    current = {r.uri: r for r in ep.refresh_record_snapshot_job(spark, tables).collect()}
    targets = {r.archival_object_uri for r in Catalogue(spark, tables).edit_row.collect()
               if route(r.source_file) == "update" and r.archival_object_uri in current}
    want = Counter((u, u[1:].replace("/", "_") + ".json", current[u].lock_version, current[u].json) for u in targets)
    got = Counter(tuple(r) for r in ep.backup_records(spark, tables)
                  .select("uri", "backup_key", "lock_version", "json").collect())
    assert got == want


def test_update_outputs_agree(spark, tables):
    current = {r.uri: r for r in ep.refresh_record_snapshot_job(spark, tables).collect()}
    outcomes = ep.bulk_update(spark, tables).collect()
    updated = {r.uri for r in outcomes if r.status == "updated"}
    written = {r.uri: r for r in ep.write_updates(spark, tables).collect()}
    assert set(written) == set(current)
    for uri, r in written.items():
        if uri in updated:
            assert r.changed and r.lock_version == current[uri].lock_version + 1 and parsed(r.json) is not None
        else:
            assert not r.changed and r.lock_version == current[uri].lock_version and r.json == current[uri].json
    last = {}
    for r in outcomes:
        if r.uri in updated and r.status in ("updated", "unchanged"):
            last[r.uri] = max(last.get(r.uri, (r.source_file, r.row_no)), (r.source_file, r.row_no))
    requests = ep.build_write_requests(spark, tables).collect()
    upd = {r.path: r for r in requests if r.kind == "update"}
    assert set(upd) == updated
    for path, r in upd.items():
        assert (r.source_file, r.row_no) == last[path] and parsed(r.body) == parsed(written[path].json)
    created = {(r.source_file, r.row_no): r for r in ep.bulk_create(spark, tables).collect() if r.status == "created"}
    made = {(r.source_file, r.row_no): r for r in requests if r.kind == "create"}
    assert set(made) == set(created)
    for key, r in made.items():
        assert r.path.startswith("/repositories/") and r.path.endswith("/archival_objects")
        assert parsed(r.body) == parsed(created[key].json)


def summary(text):
    doc = parsed(text)
    if not isinstance(doc, dict):
        return (False,) + (None,) * 8

    def s(key):
        v = doc.get(key)
        return v if isinstance(v, str) else None

    def n(key):
        v = doc.get(key)
        return len(v) if isinstance(v, list) else None

    insts = doc.get("instances") if isinstance(doc.get("instances"), list) else None
    refs = None
    if insts is not None:
        refs = sum(1 for i in insts if isinstance(i, dict) and isinstance(i.get("digital_object"), dict)
                   and "ref" in i["digital_object"])
    return (True, s("title"), s("component_id"), s("level"), n("extents"), n("dates"), n("notes"), n("instances"), refs)


def test_read_records(spark, tables):
    want = {r.uri: (r.lock_version,) + summary(r.json) for r in ep.refresh_record_snapshot_job(spark, tables).collect()}
    cols = ["lock_version", "valid", "title", "component_id", "level", "n_extents", "n_dates", "n_notes",
            "n_instances", "n_do_refs"]
    got = {r.uri: tuple(r[c] for c in cols) for r in ep.read_records(spark, tables).collect()}
    assert got == want


def test_record_diff(spark, tables):
    backups = {r.uri: r for r in ep.backup_records(spark, tables).collect()}
    written = {r.uri: r for r in ep.write_updates(spark, tables).collect()}
    accepted = Counter(r.uri for r in ep.bulk_update(spark, tables).collect() if r.status in ("updated", "unchanged"))
    want = {}
    for uri, b in backups.items():
        before, after = parsed(b.json), parsed(written[uri].json)
        if before == after:
            continue
        bm = before if isinstance(before, dict) else {}
        am = after if isinstance(after, dict) else {}
        keys = sorted(k for k in set(bm) | set(am) if k not in bm or k not in am or bm[k] != am[k])
        want[uri] = (b.lock_version, written[uri].lock_version, accepted[uri], keys)
    got = {r.uri: (r.before_version, r.after_version, r.n_rows, list(r.changed_keys))
           for r in ep.record_diff(spark, tables).collect()}
    assert got == want


def test_quarantine_follows_outcomes(spark, tables):
    outcomes = {(r.source_file, r.row_no): r for r in ep.bulk_update(spark, tables).collect()}
    rows = ep.quarantine_edits(spark, tables).collect()
    assert len(rows) == len(outcomes) == len({(r.source_file, r.row_no) for r in rows})
    for r in rows:
        o = outcomes[(r.source_file, r.row_no)]
        category = o.status if o.status in ("not_found", "invalid_record") else "ok"
        assert (r.uri, r.category, r.accepted) == (o.uri, category, category == "ok")
        assert (r.reason is None) == (category == "ok")


def test_write_creates(spark, tables):
    import re

    current = {r.uri: r for r in ep.refresh_record_snapshot_job(spark, tables).collect()}
    created = {(r.source_file, r.row_no): r for r in ep.bulk_create(spark, tables).collect() if r.status == "created"}
    from fondspark.sources.catalogue import Catalogue

    cells = {(r.source_file, r.row_no): r.repository for r in Catalogue(spark, tables).edit_row.collect()}
    rows = ep.write_creates(spark, tables).collect()
    assert len(rows) == len({r.uri for r in rows}) == len(current) + len(created)
    new = [r for r in rows if r.source_file is not None]
    assert {(r.source_file, r.row_no) for r in new} == set(created)
    for r in rows:
        if r.source_file is None:
            old = current[r.uri]
            assert (r.lock_version, r.json) == (old.lock_version, old.json)
            continue
        assert r.uri not in current and r.lock_version == 0
        assert re.fullmatch(r"/repositories/\d+/archival_objects/\d+", r.uri)
        assert parsed(r.json) == parsed(created[(r.source_file, r.row_no)].json)
        assert r.uri.split("/")[2] == re.search(r"\d+", cells[(r.source_file, r.row_no)]).group(0)


def test_run_edit_sheets_follows_each_job(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    inputs = Catalogue(spark, tables).edit_row.select("source_file", "row_no", "archival_object_uri").collect()
    updates = {(r.source_file, r.row_no): r.status for r in ep.bulk_update(spark, tables).collect()}
    creates = {(r.source_file, r.row_no): r.status for r in ep.bulk_create(spark, tables).collect()}
    out = ep.run_edit_sheets(spark, tables).collect()
    assert len(out) == len(inputs)
    got = {(r.source_file, r.row_no): (r.mode, r.uri, r.status) for r in out}
    for r in inputs:
        key, mode = (r.source_file, r.row_no), route(r.source_file)
        status = {"update": updates.get(key), "create": creates.get(key), "error": "error"}[mode]
        assert got[key] == (mode, r.archival_object_uri, status), key


def test_replay_takes_rows_with_only_deadlocks(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    cat = Catalogue(spark, tables)
    deadlock, success = set(), set()
    for r in cat.write_response.select("source_file", "row_no", "body").collect():
        body = parsed(r.body)
        if not isinstance(body, dict):
            continue
        err = body.get("error")
        first = err.get("db_error") if isinstance(err, dict) else None
        first = first[0] if isinstance(first, list) and first else None
        if isinstance(first, str) and "Deadlock found" in first:
            deadlock.add((r.source_file, r.row_no))
        if body.get("status") in ("Updated", "Created"):
            success.add((r.source_file, r.row_no))
    updates = {(r.source_file, r.row_no) for r in cat.edit_row.collect() if route(r.source_file) == "update"}
    want = (deadlock - success) & updates
    got = [(r.source_file, r.row_no) for r in ep.replay_deadlocked_edits(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_blank_multivalued(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    cat = Catalogue(spark, tables)
    n_dates = Counter(r.archival_object_id for r in cat.object_date.select("archival_object_id").collect())
    flags = {"is_scope": Counter(), "is_process": Counter(), "is_finding_aid": Counter(), "is_access": Counter(),
             "is_arrangement": Counter()}
    for r in ep.classify_notes(spark, tables).collect():
        for f, c in flags.items():
            if r[f]:
                c[r.archival_object_id] += 1
    cells = {
        "is_scope": ["scope_content"], "is_process": ["process_info"], "is_finding_aid": ["other_find_aid"],
        "is_arrangement": ["arrangement"],
        "is_access": ["access_restrict", "machine_actionable_restriction_type", "timebound_restriction_begin_date",
                      "timebound_restriction_end_date"],
    }
    dates = ["date_expression", "date_begin", "date_end", "date_type", "date_label"]
    columns = dates + [c for f in cells.values() for c in f]
    want = {}
    for r in ep.export_edit_sheet(spark, tables).collect():
        oid = int(r.archival_object_uri.rsplit("/", 1)[1])
        blanked = set(dates) if n_dates[oid] >= 2 else set()
        for f, cs in cells.items():
            if flags[f][oid] >= 2:
                blanked |= set(cs)
        want[r.archival_object_uri] = (bool(blanked),) + tuple("" if c in blanked else r[c] for c in columns)
    got = {r.archival_object_uri: (r.blanked,) + tuple(r[c] for c in columns)
           for r in ep.blank_multivalued(spark, tables).collect()}
    assert got == want


def test_note_length_quantiles(spark, tables):
    from fondspark.sources.catalogue import Catalogue

    types = {}
    for r in Catalogue(spark, tables).note.select("id", "notes").collect():
        try:
            doc = json.loads(bytes(r.notes).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict) and isinstance(doc.get("type"), str):
            types[r.id] = doc["type"]
    lengths: dict[str, list] = {}
    for r in ep.classify_notes(spark, tables).where("content IS NOT NULL").collect():
        if r.id in types:
            lengths.setdefault(types[r.id], []).append(len(r.content))
    got = {r.note_type: r for r in ep.note_length_quantiles(spark, tables).collect()}
    assert set(got) == set(lengths)
    for t, ls in lengths.items():
        ls.sort()
        n, r = len(ls), got[t]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(ls) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1, (t, q, v)


def flat_row(uri, doc):
    def ref(key):
        v = doc.get(key)
        return v.get("ref") if isinstance(v, dict) else None

    dates = doc.get("dates") if isinstance(doc.get("dates"), list) else []
    cells = {"archival_object_uri": uri, "repository": ref("repository"), "resource": ref("resource"),
             "title": doc.get("title")}
    for cell, key in (("date_expression", "expression"), ("date_begin", "begin"), ("date_end", "end"),
                      ("date_type", "date_type"), ("date_label", "label")):
        values = sorted({d.get(key) if d.get(key) is not None else "" for d in dates})
        cells[cell] = "; ".join(values) if dates else None
    extents = doc.get("extents") if isinstance(doc.get("extents"), list) else []
    for k in (1, 2):
        e = extents[k - 1] if len(extents) >= k else {}
        for cell, key in (("extent_number", "number"), ("extent_type", "extent_type"),
                          ("extent_portion", "portion"), ("extent_container_summary", "container_summary")):
            cells[f"{cell}_{k}"] = e.get(key)
    return cells


def test_flatten_records_rows_dates_and_extents(spark, tables):
    want = {}
    for r in ep.refresh_record_snapshot_job(spark, tables).collect():
        doc = parsed(r.json)
        level = doc.get("level") if isinstance(doc, dict) else None
        if isinstance(level, str) and "file" in level.lower():
            want[r.uri] = flat_row(r.uri, doc)
    cols = list(next(iter(want.values())).keys()) if want else ["archival_object_uri"]
    got = {r.archival_object_uri: {c: r[c] for c in cols} for r in ep.flatten_records(spark, tables).collect()}
    assert set(got) == set(want)
    for uri, cells in want.items():
        assert got[uri] == cells, uri

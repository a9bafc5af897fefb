"""Between the normalised tables and record documents, in both directions.

``assemble_records`` nests each object's dates, extents, notes and instances
into one document; every child table is collapsed to one row per owner (an
ordered ``collect_list``) before the joins.  ``flatten_records`` produces the
edit sheet from documents alone, for catalogues that are only available that
way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions import jsonv
from fondspark.functions import notes as nf
from fondspark.functions.uris import digital_object_uri, object_uri, repository_uri, resource_uri
from fondspark.operators.export import decode

NOTE_ROLE_TYPES = {"scope": "scopecontent", "process": "processinfo", "finding_aid": "otherfindaid",
                   "arrangement": "arrangement", "access": "accessrestrict"}


def _v(c: Column) -> Column:
    return c.cast("variant")


def _ordered(df: DataFrame, item: Column, name: str) -> DataFrame:
    g = df.where(F.col("archival_object_id").isNotNull()).groupBy("archival_object_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("k"), F.to_json(item).alias("v")))).alias("_l")
    )
    return g.select(F.col("archival_object_id").alias("id"), F.transform("_l", lambda x: x["v"]).alias(name))


def assemble_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One document per archival object: ``uri, lock_version, system_mtime, json``."""
    enum = tables["enumeration_value"]
    ao = decode(tables["archival_object"], enum, "level_id", "_level")
    dates = decode(decode(tables["object_date"], enum, "date_type_id", "_t"), enum, "label_id", "_l")
    date_obj = jsonv.build_object([
        ("jsonmodel_type", _v(F.lit("date"))), ("expression", _v(F.col("expression"))), ("begin", _v(F.col("begin"))),
        ("end", _v(F.col("end"))), ("date_type", _v(F.col("_t"))), ("label", _v(F.col("_l"))),
    ])
    extents = decode(decode(tables["extent"], enum, "extent_type_id", "_t"), enum, "portion_id", "_p")
    ext_obj = jsonv.build_object([
        ("jsonmodel_type", _v(F.lit("extent"))), ("number", _v(F.col("number"))), ("extent_type", _v(F.col("_t"))),
        ("portion", _v(F.col("_p"))), ("container_summary", _v(F.col("container_summary"))),
    ])
    # Unreadable notes are left out: a null in their place would make later edits of the record fail.
    notes = tables["note"].where(nf.parsed(F.col("notes")).isNotNull())
    note_obj = nf.parsed(F.col("notes"))
    dobj = tables["digital_object"].select(F.col("id").alias("_did"), F.col("repo_id").alias("_drepo"))
    inst = tables["object_instance"].join(dobj, F.col("digital_object_id") == F.col("_did"), "left")
    do_ref = F.when(F.col("digital_object_id").isNotNull(), jsonv.build_object([
        ("ref", _v(F.coalesce(digital_object_uri(F.col("_drepo"), F.col("_did")),
                              F.concat(F.lit("/digital_objects/"), F.col("digital_object_id").cast("string")))))]))
    inst_obj = jsonv.build_object([
        ("jsonmodel_type", _v(F.lit("instance"))), ("instance_type", _v(F.col("instance_type"))), ("digital_object", do_ref),
    ])
    parts = [
        _ordered(dates, date_obj, "_dates"), _ordered(extents, ext_obj, "_extents"),
        _ordered(notes, note_obj, "_notes"), _ordered(inst, inst_obj, "_instances"),
    ]
    j = ao
    for p in parts:
        j = j.join(p, "id", "left")

    def arr(c: str) -> Column:
        return F.concat(F.lit("["), F.array_join(F.coalesce(F.col(c), F.array()), ","), F.lit("]"))

    uri = object_uri(F.col("repo_id"), F.col("id"))
    def ref(u: Column) -> Column:
        return jsonv.build_object([("ref", _v(u))])

    head = jsonv.build_object([
        ("jsonmodel_type", _v(F.lit("archival_object"))), ("uri", _v(uri)), ("ref_id", _v(F.col("ref_id"))),
        ("title", _v(F.col("title"))), ("component_id", _v(F.col("component_id"))), ("level", _v(F.col("_level"))),
        ("publish", _v(F.col("publish"))), ("lock_version", _v(F.col("lock_version"))),
        ("resource", ref(resource_uri(F.col("repo_id"), F.col("root_record_id")))),
        ("repository", ref(repository_uri(F.col("repo_id")))),
        ("parent", F.when(F.col("parent_id").isNotNull(), ref(object_uri(F.col("repo_id"), F.col("parent_id"))))),
    ])
    lists = F.concat(
        F.lit('"dates":'), arr("_dates"), F.lit(',"extents":'), arr("_extents"),
        F.lit(',"instances":'), arr("_instances"), F.lit(',"notes":'), arr("_notes"),
    )
    j = j.withColumn("head_text", F.to_json(head))
    body = F.concat(F.expr("substring(head_text, 1, length(head_text) - 1)"), F.lit(","), lists, F.lit("}"))
    return j.select(uri.alias("uri"), "lock_version", "system_mtime", F.to_json(F.parse_json(body)).alias("json"))


def _distinct_join(items: Column, key: str) -> Column:
    vals = F.array_sort(F.array_distinct(F.transform(
        items, lambda d: F.coalesce(nf.variant_text(F.try_variant_get(d, f"$.{key}", "variant")), F.lit("")))))
    return F.when(F.size(items) > 0, F.array_join(vals, "; "))


def flatten_records(snapshot: DataFrame) -> DataFrame:
    """The edit sheet built from current documents whose level contains 'file'."""
    m = jsonv.as_object(jsonv.parse(F.col("json")))
    docs = snapshot.select("uri", m.alias("_m")).where(F.col("_m").isNotNull())
    level = jsonv.string_field(F.col("_m"), "level")
    docs = docs.where(F.coalesce(F.lower(level).contains("file"), F.lit(False)))
    d = jsonv.obj(F.col("_m"))

    def s(path: str) -> Column:
        return jsonv.as_string(F.try_variant_get(d, path, "variant"))

    dates = F.coalesce(jsonv.as_array(F.col("_m").getItem("dates")), F.expr("cast(array() as array<variant>)"))
    extents = jsonv.as_array(F.col("_m").getItem("extents"))
    notes = F.coalesce(jsonv.as_array(F.col("_m").getItem("notes")), F.expr("cast(array() as array<variant>)"))
    cols = {
        "archival_object_uri": F.col("uri"), "repository": s("$.repository.ref"), "resource": s("$.resource.ref"),
        "title": jsonv.string_field(F.col("_m"), "title"),
    }
    for k in (1, 2):
        item = F.get(extents, k - 1)
        for cell, key in (("number", "number"), ("type", "extent_type"), ("portion", "portion"),
                          ("container_summary", "container_summary")):
            cols[f"extent_{cell}_{k}"] = nf.variant_text(F.try_variant_get(item, f"$.{key}", "variant"))
    for cell, key in (("date_expression", "expression"), ("date_begin", "begin"), ("date_end", "end"),
                      ("date_type", "date_type"), ("date_label", "label")):
        cols[cell] = _distinct_join(dates, key)

    def of_type(t: str) -> Column:
        return F.filter(notes, lambda n: F.coalesce(nf.top_type(n) == t, F.lit(False)))

    for role, cell in (("scope", "scope_content"), ("process", "process_info"), ("finding_aid", "other_find_aid"),
                       ("arrangement", "arrangement")):
        texts = F.filter(F.transform(of_type(NOTE_ROLE_TYPES[role]), nf.first_content), lambda x: x.isNotNull())
        uniq = F.array_sort(F.array_distinct(texts))
        cols[cell] = F.when(F.size(uniq) > 0, F.array_join(uniq, "; "))
    acc = of_type("accessrestrict")
    for cell, fn in (("access_restrict", nf.first_content), ("machine_actionable_restriction_type", nf.restriction_types_text),
                     ("timebound_restriction_begin_date", lambda n: nf.restriction_bound(n, "begin")),
                     ("timebound_restriction_end_date", lambda n: nf.restriction_bound(n, "end"))):
        vals = F.filter(F.transform(acc, fn), lambda x: x.isNotNull())
        cols[cell] = F.when(F.size(vals) > 0, F.array_join(vals, ","))
    cols["use_standard_access_note"] = F.lit(None).cast("string")
    order = ["archival_object_uri", "repository", "resource"] + [c for c in SHEET_COLUMNS if c not in ("repository", "resource", "archival_object_uri")]
    return docs.select(*[cols[c].alias(c) for c in order])

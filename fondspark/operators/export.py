"""Operators behind the edit-sheet export.

The export selects the objects of one repository, collection and level, rolls
each object's dates, extents and notes up into sheet cells, and lists the rows
in sibling order.  Children are first cut down to the selected objects with a
semi-join, then collapsed to one row per object before any join, so dates,
extents and notes never multiply against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.functions import notes as nf
from fondspark.functions.uris import object_uri, repository_uri, resource_uri
from fondspark.operators.common import distinct_concat, global_rank, ordered_concat

DEFAULT_REPOSITORY = 12
DEFAULT_COLLECTION = "MS 343"
DEFAULT_LEVEL = "file"


def _contains_ignore_case(col: Column, needle: str) -> Column:
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))


def vocabulary(enum: DataFrame) -> DataFrame:
    """The controlled vocabulary as a broadcastable ``(id, value, enumeration)`` table."""
    return enum.select("id", "value", "enumeration")


def decode(df: DataFrame, enum: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Left-join one vocabulary id column to its label (NULL for unknown or NULL ids)."""
    voc = vocabulary(enum).select(F.col("id").alias(f"_{out_col}_id"), F.col("value").alias(out_col))
    return df.join(voc, df[id_col] == voc[f"_{out_col}_id"], "left").drop(f"_{out_col}_id")


def build_uris(ao: DataFrame) -> DataFrame:
    """Repository, collection and object URIs of every object, from its own ids."""
    return ao.select(
        "id",
        repository_uri(F.col("repo_id")).alias("repository"),
        resource_uri(F.col("repo_id"), F.col("root_record_id")).alias("resource"),
        object_uri(F.col("repo_id"), F.col("id")).alias("archival_object_uri"),
    )


def sheet_title(title: Column) -> Column:
    """The title as the sheet shows it: every double quote turned into a single quote."""
    return F.replace(title, F.lit('"'), F.lit("'"))


def normalise_title(ao: DataFrame) -> DataFrame:
    return ao.select("id", sheet_title(F.col("title")).alias("sheet_title"))


def select_objects(
    ao: DataFrame,
    resource: DataFrame,
    enum: DataFrame,
    repo_id: int = DEFAULT_REPOSITORY,
    collection: str = DEFAULT_COLLECTION,
    level: str = DEFAULT_LEVEL,
) -> DataFrame:
    """Objects whose collection is in ``repo_id`` with an identifier containing
    ``collection`` and whose level contains ``level`` (both ignoring case)."""
    res = resource.where((F.col("repo_id") == repo_id) & _contains_ignore_case(F.col("identifier"), collection)).select(
        F.col("id").alias("_res_id"), "identifier"
    )
    levels = vocabulary(enum).where(_contains_ignore_case(F.col("value"), level)).select(
        F.col("id").alias("_level_id"), F.col("value").alias("level")
    )
    return ao.join(res, ao["root_record_id"] == res["_res_id"]).join(levels, ao["level_id"] == levels["_level_id"]).drop(
        "_res_id", "_level_id"
    )


def classify_notes(note: DataFrame) -> DataFrame:
    """Flag each note the way the export does and extract its first text."""
    v = nf.parsed(F.col("notes"))
    return note.select(
        "id",
        "archival_object_id",
        nf.export_flag(F.col("notes"), "scope").alias("is_scope"),
        nf.export_flag(F.col("notes"), "process").alias("is_process"),
        nf.export_flag(F.col("notes"), "finding_aid").alias("is_finding_aid"),
        nf.export_flag(F.col("notes"), "access").alias("is_access"),
        nf.export_flag(F.col("notes"), "arrangement").alias("is_arrangement"),
        v.isNotNull().alias("valid_json"),
        nf.first_content(v).alias("content"),
    )


def decode_enums(date: DataFrame, extent: DataFrame, enum: DataFrame) -> DataFrame:
    """Dates and extents with their two vocabulary ids replaced by labels."""
    d = decode(decode(date, enum, "date_type_id", "first"), enum, "label_id", "second")
    e = decode(decode(extent, enum, "extent_type_id", "first"), enum, "portion_id", "second")
    cols = ["kind", "id", "archival_object_id", "first", "second"]
    return d.withColumn("kind", F.lit("date")).select(*cols).unionByName(
        e.withColumn("kind", F.lit("extent")).select(*cols)
    )


def owners_in(ao: DataFrame, repo_id: int) -> DataFrame:
    """Ids of the objects of one repository."""
    return ao.where(F.col("repo_id") == repo_id).select(F.col("id").alias("_owner_id"))


def owned_by(children: DataFrame, owners: DataFrame) -> DataFrame:
    """Children whose ``archival_object_id`` is among ``owners._owner_id``."""
    return children.join(owners, children["archival_object_id"] == owners["_owner_id"], "left_semi")


def scope_children(ao: DataFrame, date: DataFrame, note: DataFrame, extent: DataFrame, repo_id: int = DEFAULT_REPOSITORY) -> DataFrame:
    owners = owners_in(ao, repo_id)
    parts = [
        owned_by(t.select("id", "archival_object_id"), owners).withColumn("kind", F.lit(k))
        for k, t in (("date", date), ("note", note), ("extent", extent))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "id", "archival_object_id")


DATE_CELLS = ("date_expression", "date_begin", "date_end", "date_type", "date_label")


def date_cells(dates: DataFrame, enum: DataFrame) -> DataFrame:
    """Collapse dates (already scoped) into the five date cells, one row per owner."""
    d = decode(decode(dates, enum, "date_type_id", "_type"), enum, "label_id", "_label")
    def e(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return d.groupBy("archival_object_id").agg(
        distinct_concat(e("expression")).alias("date_expression"),
        distinct_concat(e("begin")).alias("date_begin"),
        distinct_concat(e("end")).alias("date_end"),
        distinct_concat(e("_type")).alias("date_type"),
        distinct_concat(e("_label")).alias("date_label"),
        F.count(F.lit(1)).alias("n_dates"),
    )


def rollup_dates(ao: DataFrame, date: DataFrame, enum: DataFrame, repo_id: int = DEFAULT_REPOSITORY) -> DataFrame:
    return date_cells(owned_by(date, owners_in(ao, repo_id)), enum).drop("n_dates")


EXTENT_LISTS = ("extent_numbers", "extent_types", "extent_portions", "extent_summaries")


def extent_lists(extents: DataFrame, enum: DataFrame) -> DataFrame:
    """Collapse extents (already scoped) into four '; '-joined lists in extent id order."""
    e = decode(decode(extents, enum, "extent_type_id", "_type"), enum, "portion_id", "_portion")
    first_two = F.slice(F.array_sort(F.collect_list(F.struct(
        F.col("id").alias("id"), F.col("number").alias("number"), F.col("_type").alias("extent_type"),
        F.col("_portion").alias("portion"), F.col("container_summary").alias("container_summary"),
    ))), 1, 2)
    return e.groupBy("archival_object_id").agg(
        ordered_concat(F.col("id"), F.col("number"), "; ").alias("extent_numbers"),
        ordered_concat(F.col("id"), F.col("_type"), "; ").alias("extent_types"),
        ordered_concat(F.col("id"), F.col("_portion"), "; ").alias("extent_portions"),
        ordered_concat(F.col("id"), F.col("container_summary"), "; ").alias("extent_summaries"),
        first_two.alias("_first_extents"),
        F.count(F.lit(1)).alias("n_extents"),
    )


def rollup_extents(ao: DataFrame, extent: DataFrame, enum: DataFrame, repo_id: int = DEFAULT_REPOSITORY) -> DataFrame:
    return extent_lists(owned_by(extent, owners_in(ao, repo_id)), enum).select("archival_object_id", *EXTENT_LISTS)


EXTENT_SLOT_CELLS = (
    "extent_number_1", "extent_type_1", "extent_portion_1", "extent_container_summary_1",
    "extent_number_2", "extent_type_2", "extent_portion_2", "extent_container_summary_2",
)


def _slot(joined: Column, k: int) -> Column:
    if k == 1:
        return F.substring_index(joined, "; ", 1)
    return F.when(joined.contains("; "), F.substring_index(F.substring_index(joined, "; ", 2), "; ", -1))


def extent_slot_columns(lists_prefix: str = "") -> list[Column]:
    """The eight extent cells split from the joined lists, as the export does."""
    names = dict(zip(("number", "type", "portion", "container_summary"), EXTENT_LISTS))
    out = []
    for k in (1, 2):
        for cell, lst in names.items():
            out.append(_slot(F.col(lists_prefix + lst), k).alias(f"extent_{cell}_{k}"))
    return out


def whole_extent_slot_columns() -> list[Column]:
    """The eight extent cells taken from the first two whole extents by id."""
    out = []
    for k in (1, 2):
        item = F.get(F.col("_first_extents"), k - 1)
        for cell, fld in (("number", "number"), ("type", "extent_type"), ("portion", "portion"), ("container_summary", "container_summary")):
            out.append(item[fld].alias(f"extent_{cell}_{k}"))
    return out


def extent_slots(rollup: DataFrame) -> DataFrame:
    return rollup.select("archival_object_id", *extent_slot_columns())


NOTE_CELLS = {
    "scope": "scope_content",
    "process": "process_info",
    "finding_aid": "other_find_aid",
    "arrangement": "arrangement",
}
ACCESS_CELLS = (
    "access_restrict",
    "machine_actionable_restriction_type",
    "timebound_restriction_begin_date",
    "timebound_restriction_end_date",
)


def note_facts(note: DataFrame, by_type: bool = False) -> DataFrame:
    """Per note: role flags, first text and access fields, ready for one rollup pass.

    With ``by_type`` a note counts for a role only when it parses and its
    top-level type equals the role's type exactly; otherwise the export's raw
    byte tests apply.
    """
    v = nf.parsed(F.col("notes"))
    base = note.select("id", "archival_object_id", F.col("notes"), v.alias("_v"))
    flags = {}
    for role in ("scope", "process", "finding_aid", "access", "arrangement"):
        if by_type:
            flags[role] = F.coalesce(nf.top_type(F.col("_v")) == nf.NOTE_TYPES[role], F.lit(False))
        else:
            flags[role] = nf.export_flag(F.col("notes"), role)
    return base.select(
        "id",
        "archival_object_id",
        *[flags[r].alias(f"is_{r}") for r in flags],
        nf.first_content(F.col("_v")).alias("content"),
        nf.restriction_types_text(F.col("_v")).alias("_types"),
        nf.restriction_bound(F.col("_v"), "begin").alias("_begin"),
        nf.restriction_bound(F.col("_v"), "end").alias("_end"),
    )


def note_cells(facts: DataFrame) -> DataFrame:
    """One pass over the notes giving all nine note cells and per-role counts."""
    aggs = []
    for role, cell in NOTE_CELLS.items():
        flag = F.col(f"is_{role}")
        aggs.append(distinct_concat(F.when(flag, F.col("content"))).alias(cell))
        aggs.append(F.sum(flag.cast("int")).alias(f"n_{role}"))
    acc = F.col("is_access")
    for cell, src in zip(ACCESS_CELLS, ("content", "_types", "_begin", "_end")):
        aggs.append(ordered_concat(F.col("id"), F.when(acc, F.col(src)), ",").alias(cell))
    aggs.append(F.sum(acc.cast("int")).alias("n_access"))
    return facts.groupBy("archival_object_id").agg(*aggs)


def rollup_notes(ao: DataFrame, note: DataFrame, repo_id: int = DEFAULT_REPOSITORY) -> DataFrame:
    return note_cells(note_facts(owned_by(note, owners_in(ao, repo_id))))


def sibling_order(ao: DataFrame) -> DataFrame:
    """Rank every object by parent (NULL first), position, id."""
    order = [F.col("parent_id").asc_nulls_first(), F.col("position").asc_nulls_first(), F.col("id").asc()]
    return global_rank(ao.select("id", "parent_id", "position"), order, "rank")

"""The edit-sheet export: one row per selected archival object, 26 text cells.

Plan shape: select objects (collection and level filters, vocabulary broadcast)
-> semi-join each child table to the selected objects of the repository ->
three aggregates keyed by object id (dates, extents, all five note kinds in
one pass over ``note``) -> three left joins on the same key -> a global sibling
rank computed without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions.uris import object_uri, repository_uri, resource_uri
from fondspark.operators import export as ex
from fondspark.operators.common import global_rank
from fondspark.sources.catalogue import Catalogue
from fondspark.sources.sheets import DEFAULT_ENCODING, write_edit_sheet



def sheet_row_order() -> list:
    """Sibling order: parent (NULL first), then position, ties broken by id."""
    return [F.col("parent_id").asc_nulls_first(), F.col("position").asc_nulls_first(), F.col("id").asc()]

COUNT_COLUMNS = ("n_dates", "n_extents", "n_scope", "n_process", "n_finding_aid", "n_arrangement", "n_access")


def export_frame(
    cat: Catalogue,
    repo_id: int = ex.DEFAULT_REPOSITORY,
    collection: str = ex.DEFAULT_COLLECTION,
    level: str = ex.DEFAULT_LEVEL,
    corrected: bool = False,
    per_collection: bool = False,
) -> DataFrame:
    """The export with ``sheet_row``, the 26 cells and per-object child counts.

    ``corrected`` keeps quotes in titles, classifies notes by their parsed type
    and fills extent slots from whole extents instead of splitting joined text.
    With ``per_collection`` the rows also carry ``collection_id`` and
    ``collection`` (the resource identifier), and ``sheet_row`` counts from 0
    within each collection.
    """
    objs = ex.select_objects(cat.archival_object, cat.resource, cat.enumeration_value, repo_id, collection, level).select(
        "id", "repo_id", "root_record_id", "parent_id", "position", "title", F.col("identifier").alias("collection")
    )
    owners = objs.where(F.col("repo_id") == repo_id).select(F.col("id").alias("_owner_id"))
    dates = ex.date_cells(ex.owned_by(cat.object_date, owners), cat.enumeration_value)
    extents = ex.extent_lists(ex.owned_by(cat.extent, owners), cat.enumeration_value)
    notes = ex.note_cells(ex.note_facts(ex.owned_by(cat.note, owners), by_type=corrected))

    def keyed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnRenamed("archival_object_id", f"_{prefix}_key")

    sheet = (
        objs.join(keyed(dates, "d"), objs["id"] == F.col("_d_key"), "left")
        .join(keyed(extents, "e"), objs["id"] == F.col("_e_key"), "left")
        .join(keyed(notes, "n"), objs["id"] == F.col("_n_key"), "left")
    )
    slots = ex.whole_extent_slot_columns() if corrected else ex.extent_slot_columns()
    title = F.col("title") if corrected else ex.sheet_title(F.col("title"))
    projected = sheet.select(
        "id",
        "parent_id",
        "position",
        repository_uri(F.col("repo_id")).alias("repository"),
        resource_uri(F.col("repo_id"), F.col("root_record_id")).alias("resource"),
        object_uri(F.col("repo_id"), F.col("id")).alias("archival_object_uri"),
        title.alias("title"),
        *slots,
        *[F.col(c) for c in ex.DATE_CELLS],
        F.col("scope_content"),
        F.lit(None).cast("string").alias("use_standard_access_note"),
        *[F.col(c) for c in ex.ACCESS_CELLS],
        F.col("process_info"),
        F.col("other_find_aid"),
        F.col("arrangement"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.col("root_record_id").alias("collection_id"),
        "collection",
    )
    if not per_collection:
        ranked = global_rank(projected, sheet_row_order(), "sheet_row")
        return ranked.select("sheet_row", *SHEET_COLUMNS, *COUNT_COLUMNS)
    ranked = global_rank(projected, [F.col("collection_id").asc(), *sheet_row_order()], "_rank")
    first = ranked.groupBy("collection_id").agg(F.min("_rank").alias("_first"))
    numbered = ranked.join(first, "collection_id").withColumn("sheet_row", F.col("_rank") - F.col("_first"))
    return numbered.select("collection_id", "collection", "sheet_row", *SHEET_COLUMNS, *COUNT_COLUMNS)


def export_edit_sheet(
    cat: Catalogue,
    repo_id: int = ex.DEFAULT_REPOSITORY,
    collection: str = ex.DEFAULT_COLLECTION,
    level: str = ex.DEFAULT_LEVEL,
    corrected: bool = False,
) -> DataFrame:
    """The 26-column edit sheet with its ``sheet_row``, in sheet order."""
    return export_frame(cat, repo_id, collection, level, corrected).select("sheet_row", *SHEET_COLUMNS)


def export_collections(
    cat: Catalogue,
    repo_id: int = ex.DEFAULT_REPOSITORY,
    level: str = ex.DEFAULT_LEVEL,
    corrected: bool = False,
) -> DataFrame:
    """Edit sheets for every collection of ``repo_id`` in one pass over the tables.

    Exporting collection by collection reads every child table once per
    collection; here the selection, the three rollups and the joins run once,
    and one range-partitioned rank orders all collections together.  Each
    collection's ``sheet_row`` starts at 0, as in its own export.
    """
    frame = export_frame(cat, repo_id, "", level, corrected, per_collection=True)
    return frame.select("collection_id", "collection", "sheet_row", *SHEET_COLUMNS)


def export_collections_to_csv(sheets: DataFrame, path: str, encoding: str = DEFAULT_ENCODING) -> str:
    """Write each collection's sheet under ``<path>/collection_id=<id>/`` in ``sheet_row`` order.

    Rows come out of the rank range-partitioned by (collection, sibling order),
    so a sort within each part keeps them in order and the partitioned write
    needs no further sort.
    """
    return write_edit_sheet(sheets, path, encoding, order_by="sheet_row", range_partitioned=True,
                            partition_by="collection_id")


def export_to_csv(sheet: DataFrame, path: str, encoding: str = DEFAULT_ENCODING, one_file: bool = False) -> str:
    """Write an exported sheet as CSV in ``sheet_row`` order; returns the encoding used.

    The export comes out of the sibling rank already range-partitioned in
    ``sheet_row`` order, so parts are written in order without another sort
    across the cluster.
    """
    return write_edit_sheet(sheet, path, encoding, order_by="sheet_row", range_partitioned=True, one_file=one_file)

"""fondspark: bulk work on archival catalogue metadata, expressed as Spark jobs.

The library flattens normalised catalogue tables into a one-row-per-record edit
sheet, and merges sheets of sparse edits back into nested JSON record documents,
creating or updating titles, extents, dates, notes and access restrictions while
preserving everything an edit does not touch.  Every operator is a DataFrame to
DataFrame function built from Spark's own column expressions.
"""

SHEET_COLUMNS = (
    "repository",
    "resource",
    "archival_object_uri",
    "title",
    "extent_number_1",
    "extent_type_1",
    "extent_portion_1",
    "extent_container_summary_1",
    "extent_number_2",
    "extent_type_2",
    "extent_portion_2",
    "extent_container_summary_2",
    "date_expression",
    "date_begin",
    "date_end",
    "date_type",
    "date_label",
    "scope_content",
    "use_standard_access_note",
    "access_restrict",
    "machine_actionable_restriction_type",
    "timebound_restriction_begin_date",
    "timebound_restriction_end_date",
    "process_info",
    "other_find_aid",
    "arrangement",
)

__all__ = ["SHEET_COLUMNS"]

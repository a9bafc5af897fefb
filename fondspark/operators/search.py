"""Finds notes by their words, and totals holdings: reports that pick what to edit and what to store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions import jsonv
from fondspark.functions.notes import parsed
from fondspark.functions.uris import object_uri

NOT_WORD = r"[^\p{L}\p{Nd}\p{M}]+"


def note_texts(note: Column) -> Column:
    """All texts of a note: the strings at ``content`` in the note itself and in its subnotes."""

    def texts(holder: Column) -> Column:
        content = F.try_variant_get(holder, "$.content", "variant")
        return F.array_compact(F.concat(
            F.array(jsonv.as_string(content)),
            F.coalesce(F.transform(jsonv.as_array(content), jsonv.as_string), F.expr("cast(array() as array<string>)")),
        ))

    subnotes = jsonv.as_array(F.try_variant_get(note, "$.subnotes", "variant"))
    nothing = F.expr("cast(array() as array<string>)")
    return F.concat(texts(note), F.coalesce(F.flatten(F.transform(subnotes, texts)), nothing))


def note_words(notes: DataFrame) -> DataFrame:
    """An index of all notes: one row per note and different word in its texts, in lower case."""
    words = F.array_distinct(F.split(F.lower(F.array_join(note_texts(parsed(F.col("notes"))), " ")), NOT_WORD))
    return notes.select("archival_object_id", F.col("id").alias("note_id"), F.explode(words).alias("word")).where("word != ''")


def search_notes(index: DataFrame, objects: DataFrame, words: list[str]) -> DataFrame:
    """Objects that own a note with all the given words, and those notes.

    Only index rows of the given words are shuffled.  Without words every note with a text matches.
    """
    wanted = sorted({word.lower() for word in words})
    hits = index.where(F.col("word").isin(wanted)) if wanted else index
    notes = hits.groupBy("archival_object_id", "note_id").agg(F.count("*").alias("_n"))
    notes = notes.where(F.col("_n") == len(wanted)) if wanted else notes
    owners = notes.groupBy("archival_object_id").agg(F.array_sort(F.collect_list("note_id")).alias("note_ids"))
    return objects.join(owners, objects["id"] == owners["archival_object_id"]).select(
        "id", object_uri(F.col("repo_id"), F.col("id")).alias("uri"), "note_ids")


def repeated_rows(creates: DataFrame) -> DataFrame:
    """Sets of create rows with equal cells, each with its first row; blank and missing cells are equal."""
    cells = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in SHEET_COLUMNS]
    rows = creates.select("source_file", "row_no", F.struct(*cells).alias("cells"))
    sets = rows.groupBy("cells").agg(
        F.min(F.struct("source_file", "row_no")).alias("_first"), F.count("*").alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
    return sets.where("n_rows > 1").select(
        F.col("_first.source_file").alias("first_file"), F.col("_first.row_no").alias("first_row"), "n_rows", "n_files",
        F.col("cells.archival_object_uri").alias("parent_uri"), F.col("cells.title").alias("title"))


def readable_number(text: Column) -> Column:
    """The text of a number without thousands separators and surrounding white space; NULL if it is none."""
    bare = F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(bare.rlike(r"^[0-9]+(\.[0-9]+)?\z"), bare)


def holdings_by_unit(objects: DataFrame, extents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Total recorded extent of file-level objects per collection and unit.

    Sums are taken over decimals, so they don't depend on the order of rows; only numbers that no decimal of 26 digits
    before the point holds are added as floating-point numbers.
    """
    levels = vocabulary.where("value = 'file'").select(F.col("id").alias("level_id"))
    files = objects.join(levels, "level_id", "left_semi").select(F.col("id").alias("archival_object_id"), "root_record_id")
    number = readable_number(F.col("number"))
    exact = number.try_cast("decimal(38, 12)")
    found = extents.join(files, "archival_object_id").withColumns({"_number": number, "_exact": exact})
    large = F.when(F.col("_exact").isNull(), F.col("_number").cast("double"))
    totals = found.groupBy("root_record_id", "extent_type_id").agg(
        F.count("*").alias("n_extents"),
        (F.coalesce(F.sum("_exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large), F.lit(0.0))).alias("total"),
        F.count_if(F.col("_number").isNull()).alias("n_unreadable"),
    )
    units = vocabulary.select(F.col("id").alias("extent_type_id"), F.col("value").alias("extent_type"))
    return totals.join(units, "extent_type_id", "left").select(
        "root_record_id", "extent_type_id", "extent_type", "n_extents", "total", "n_unreadable")

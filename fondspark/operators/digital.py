"""Digital-object links of records: lookups, title ranges and request titles.

A record's instances may point at digital objects.  Their titles feed the
subject line of the standard access note.  Links are exploded into one row per
instance, joined to the digital objects by URI (a shuffle join that splits an
object named by very many links), and summarised back per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.functions.uris import digital_object_uri
from fondspark.operators.common import lookup
from fondspark.operators.merge import AccessNoteWording, STANDARD_RESTRICTION_TYPE, standard_note_text


def digital_object_titles(digital_object: DataFrame) -> DataFrame:
    return digital_object.select(
        digital_object_uri(F.col("repo_id"), F.col("id")).alias("_do_uri"), F.col("title").alias("_do_title")
    )


def lookup_digital_objects(snapshot: DataFrame, digital_object: DataFrame) -> DataFrame:
    """One row per instance holding a string ``digital_object.ref``, with the target's title."""
    m = jsonv.as_object(jsonv.parse(F.col("json")))
    inst = snapshot.select("uri", F.posexplode(jsonv.as_array(m.getItem("instances"))).alias("pos", "_i"))
    refs = inst.select(
        "uri", F.col("pos").cast("int").alias("pos"),
        jsonv.as_string(F.try_variant_get(F.col("_i"), "$.digital_object.ref", "variant")).alias("ref"),
    ).where(F.col("ref").isNotNull())
    titles = digital_object_titles(digital_object).dropDuplicates(["_do_uri"])
    titles = titles.select(F.col("_do_uri").alias("ref"), F.lit(True).alias("_found"), F.col("_do_title").alias("title"))
    return lookup(refs, titles, "ref").select("uri", "pos", "ref", F.coalesce("_found", F.lit(False)).alias("found"), "title")


def title_range(links: DataFrame) -> DataFrame:
    """One title, or '<lowest>-<highest>' by code point; NULL when any link lacks a title."""
    agg = links.groupBy("uri").agg(
        F.count(F.lit(1)).cast("int").alias("n_refs"),
        F.count("title").alias("_n_titles"),
        F.min("title").alias("_lo"),
        F.max("title").alias("_hi"),
    )
    do_title = (
        F.when(F.col("n_refs") == 1, F.col("_lo"))
        .when(F.col("_n_titles") == F.col("n_refs"), F.concat(F.col("_lo"), F.lit("-"), F.col("_hi")))
    )
    return agg.select("uri", "n_refs", do_title.alias("do_title"))


def request_title(snapshot: DataFrame, digital_object: DataFrame) -> DataFrame:
    """Title for the standard access link: digital-object titles first, then component_id."""
    valid = snapshot.where(jsonv.parse(F.col("json")).isNotNull())
    ranges = title_range(lookup_digital_objects(valid, digital_object))
    component_id = jsonv.let(
        jsonv.field(jsonv.as_object(jsonv.parse(F.col("json"))), "component_id"),
        lambda found: F.when(jsonv.as_string(found) != "", jsonv.as_string(found)),
    )
    base = valid.select("uri", component_id.alias("_component_id"))
    out = base.join(ranges, "uri", "left")
    chosen = F.coalesce(F.when(F.col("do_title") != "", F.col("do_title")), F.col("_component_id"))
    return out.select("uri", chosen.alias("request_title"))


def standard_access_note(snapshot: DataFrame, digital_object: DataFrame,
                         wording: AccessNoteWording = AccessNoteWording()) -> DataFrame:
    titles = request_title(snapshot, digital_object)
    return titles.select(
        "uri",
        standard_note_text(F.col("request_title"), wording).alias("note_text"),
        F.array(F.lit(STANDARD_RESTRICTION_TYPE)).alias("restriction_types"),
    )


def dangling_digital_objects(links: DataFrame) -> DataFrame:
    """Links whose digital object does not exist, with ids parsed from the ref."""
    pat = r"^/repositories/(\d+)/digital_objects/(\d+)$"
    ok = F.col("ref").rlike(pat)
    return links.where(~F.col("found")).select(
        "uri", "pos", "ref",
        F.when(ok, F.regexp_extract("ref", pat, 1).cast("bigint")).alias("repo_id"),
        F.when(ok, F.regexp_extract("ref", pat, 2).cast("bigint")).alias("id"),
    )

"""Catalogue URIs built from ids.

``concat`` yields NULL as soon as one part is NULL, which is the wanted
behaviour for a URI with a missing id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repository_uri(repo_id: Column) -> Column:
    return F.concat(F.lit("/repositories/"), repo_id.cast("string"))


def resource_uri(repo_id: Column, resource_id: Column) -> Column:
    return F.concat(F.lit("/repositories/"), repo_id.cast("string"), F.lit("/resources/"), resource_id.cast("string"))


def object_uri(repo_id: Column, object_id: Column) -> Column:
    return F.concat(
        F.lit("/repositories/"), repo_id.cast("string"), F.lit("/archival_objects/"), object_id.cast("string")
    )


def digital_object_uri(repo_id: Column, do_id: Column) -> Column:
    return F.concat(
        F.lit("/repositories/"), repo_id.cast("string"), F.lit("/digital_objects/"), do_id.cast("string")
    )


def backup_key(uri: Column) -> Column:
    """File name of a record's backup: the URI without its first character,
    every '/' turned into '_', plus '.json'."""
    return F.concat(F.translate(F.substring(uri, 2, 1 << 30), "/", "_"), F.lit(".json"))


def repository_number(cell: Column) -> Column:
    """The repository id named by a repository cell such as '/repositories/12'."""
    digits = F.regexp_extract(cell, r"(\d+)", 1)
    return F.when(digits != F.lit(""), digits.cast("bigint"))

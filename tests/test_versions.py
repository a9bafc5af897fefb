"""Runs on a store that keeps every version: many sheets at once, conflicts, undoing and compaction."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from fondspark.session import create_text_file, new_output_dir, read_text_file
from tests.test_changes import edits


def versions(store):
    return sorted((r.uri, r.lock_version, r.written_by or "", r.replaced_by or "", r.json) for r in store.history().collect())


def state(df):
    return {r.uri: (r.lock_version, r.json) for r in df.collect()}


def sheet(spark, name, *rows):
    return edits(spark, *rows).withColumn("source_file", F.lit(name))


def test_only_one_writer_creates_a_name(spark):
    path = f"{new_output_dir(spark, 'names')}/one"
    assert [create_text_file(spark, path, text) for text in "ab"] == [True, False] and read_text_file(spark, path) == "a"

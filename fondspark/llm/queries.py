"""The jobs of this package over a folder of Parquet tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondspark.llm.bpe import encode_documents
from fondspark.llm.divergence import source_divergence
from fondspark.llm.forest import nearest_neighbours
from fondspark.llm.language import identify_languages
from fondspark.llm.mixing import mix_sources
from fondspark.llm.neardup import near_duplicates
from fondspark.llm.ngrams import score_documents
from fondspark.llm.personal import KINDS, find_personal_data
from fondspark.llm.repeats import remove_repeats
from fondspark.llm.sharding import shard_by_tree
from fondspark.llm.topk import exact_top_k
from fondspark.llm.toxicity import score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, alike documents together."""
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    dimensions = {
        "length": F.log1p(F.octet_length("text")),
        "wide characters": F.octet_length("text") / F.greatest(F.length("text"), F.lit(1)),
        "lines": F.log1p(lines),
    }
    shards = shard_by_tree(table(spark, folder, "documents"), dimensions)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one, and where those were."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and which one of each class to keep."""
    return near_duplicates(table(spark, folder, "documents")).drop("text_hash")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest rows of every twentieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest quantised inner products of every twentieth embedding, exactly."""
    return exact_top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document's id as text, modulo ``divisor``: deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model learned from six sevenths of them."""
    return score_documents(table(spark, folder, "documents"), id_remainder(7) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = id_remainder(3) == 1
    found = identify_languages(table(spark, folder, "documents"), ~held_out, vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of them."""
    held_out = id_remainder(3) == 1
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_sources_compared(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and which terms each of them overuses."""
    return source_divergence(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of strict finds, and all finds by place."""
    found = find_personal_data(table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))

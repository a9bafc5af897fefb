"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with their columns; the last one
returns token ids.  Between stages the documents are written to the shared work folder, so a lost executor costs at
most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondspark.llm.bpe import encode_documents
from fondspark.llm.language import UNKNOWN, identify_languages
from fondspark.llm.mixing import mix_sources
from fondspark.llm.neardup import near_duplicates
from fondspark.llm.queries import table, vocabulary
from fondspark.llm.repeats import remove_repeats
from fondspark.llm.staging import staged


def same_document() -> Column:
    """Whether a document of a stage is the one that ``_id`` and ``_hash`` name; ids may be null or repeated."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text is null or has no letter; all others stay, also if no language can be learned."""
    found = identify_languages(docs, F.lit(True), vocabulary("piece_bpe_32k.model"))
    rejected = found.where(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rejected = staged(rejected.distinct(), "rejected")
    wordless = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.join(rejected, same_document() & wordless, "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates, and one row of each document."""
    surplus = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    repeated = docs.groupBy(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash")).count().where("count > 1")
    surplus, repeated = staged(surplus, "surplus"), staged(repeated.drop("count"), "repeated-rows")
    kept = docs.join(surplus, same_document(), "left_anti")
    single = kept.join(repeated, same_document(), "left_anti")
    one = kept.join(repeated, same_document(), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(one).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stand in an earlier document; a document of which nothing is left goes."""
    cut = remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.where((F.size("removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    copies = staged(copies.agg(F.max("copies").alias("copies")), "copies-taken")
    taken = docs.join(copies, same_document()).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the decoded text."""
    return encode_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("mixing of sources", mix_to_weights),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on; ``run`` writes each
stage's result as Parquet and hands what it reads back to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import Scratch
from changeflow.llm.mixing import cycling_weights, mix_sources, unit_of
from changeflow.llm.near_duplicates import near_duplicates
from changeflow.llm.packing import pack_documents
from changeflow.llm.pseudonyms import pseudonymise
from changeflow.llm.quality import score_quality, train_quality
from changeflow.llm.queries import LEAST_QUALITY, held_out, pseudonym_key, tokenizer_file
from changeflow.operators.offsets import bounded_broadcast
from changeflow.sources.tables import read_table

#: Documents whose word shingles are at least this similar are near copies.
LEAST_SIMILARITY = 0.8


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk; it learns from the folder's labels."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality(docs, labels), keep_text=True)
    return scored.where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``own_id``: the doc_id, or a number of its own for each further text that rows with the same doc_id have."""
    text_hash = F.xxhash64("text")
    several = (docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text_hash).alias("first_text"), F.max(text_hash).alias("last_text"))
               .where("first_text < last_text").drop("last_text"))
    other = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    return (docs.join(bounded_broadcast(several), "doc_id", "left")
            .withColumn("own_id", F.when(F.coalesce(text_hash == F.col("first_text"), F.lit(True)), F.col("doc_id")).otherwise(other)).drop("first_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.  Documents without an id aren't compared and stay; so do different texts with one id."""
    named = with_own_ids(docs)
    kept = near_duplicates(named.select(F.col("own_id").alias("doc_id"), "text"), LEAST_SIMILARITY).where("kept and doc_id is not null")
    ones = named.join(kept.select(F.col("doc_id").alias("own_id")), "own_id", "left_semi").dropDuplicates(["own_id"])
    return ones.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    hidden = pseudonymise(docs, pseudonym_key(), valid_cards=True)
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    mixed = mix_sources(docs, cycling_weights(docs)).where("copies > 0")
    copies = mixed.select(F.col("source").alias("of"), "unit", "copies").distinct()
    taken = docs.withColumn("own", unit_of(docs)).join(copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("own") == F.col("unit")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs

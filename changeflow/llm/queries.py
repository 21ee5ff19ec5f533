"""Corpus jobs over an input folder: each takes (spark, folder) and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .html_text import extract_main_text
from .licences import find_licences
from .mixing import cycling_weights, mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .pseudonyms import pseudonymise
from .quality import score_quality, train_quality
from .token_files import read_token_files, write_token_files
from .url_filter import judge_urls

#: Texts that score less are taken for junk.
LEAST_QUALITY = 0.3
#: Rules by which pages are judged: verdict, host with its subdomains, start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The key of the pseudonyms: PSEUDONYM_KEY, or a public one that protects nothing, for trials."""
    return os.environ.get("PSEUDONYM_KEY", "public trial key")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: every fifth, by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), similarity=0.85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), capacity=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix in which the sources weigh 3, 1, 2 in turn."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cycling_weights(docs), share=1.5).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rules on its url or else by its host's links."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with the family it names."""
    return find_licences(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and how many there are."""
    return pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(), valid_cards=True).select("doc_id", "text", "replaced")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from compact token files: its place in the corpus, its length and a checksum of its ids."""
    files = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), files, end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

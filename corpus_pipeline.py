"""Turns raw documents into training sequences: the right languages, good texts, no near copies, no personal data, packed.

Every stage takes the session, the documents that are left and the folder of tables, and returns what it keeps. All but the last
return the columns of the documents table. Null and empty texts go at the first stage, as they have no language. Repeated rows
are copies, of which one stays. An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm import languages, packing, pii, quality, simhash
from passline.llm.tables import stored
from passline.llm.words import vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents at least half of whose words are in known languages, however these are mixed."""
    model = languages.trained(docs, ~languages.held_out())
    return docs.where(languages.language(F.col("text"), model, spark)["known"] >= 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that are likelier of good than of bad quality."""
    model = quality.trained(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~languages.held_out())
    return docs.where(quality.quality(F.col("text"), model, spark) >= 0.5)


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, found by SimHash fingerprints."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered, id_col="_row")
    return numbered.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").drop("_row")


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of personal data in its place and keeps ``n_chars`` the length of the text."""
    spans = pii.personal_spans(F.col("text"), pii.trained(docs))["all"]
    clean = docs.withColumn("text", pii.redacted(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs token ids into sequences of 2048; see ``packing.packed`` for the columns."""
    return packing.packed(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("no_near_copies", no_near_copies),
    ("no_personal_data", no_personal_data),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table. Each stage's rows are stored, and the next one reads them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

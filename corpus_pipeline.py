"""Turn raw documents into training data: filter, deduplicate, decontaminate, mix and tokenise.

``STAGES`` lists the stages in order. Each takes the documents that the one
before kept and returns those that it keeps, with the same columns; the last
returns where each document stands in the token files that it wrote.

A null text is judged like an empty one. Documents without a doc_id take part,
and of rows with one doc_id the second stage keeps one. No documents give no
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.decontaminate import find_benchmark_items
from tillflow.llm.jaccard_join import similar_documents
from tillflow.llm.jobs import END_ID, GOOD_SCORE, TOKENIZER, read_table
from tillflow.llm.mixing import mix_sources, take_copies
from tillflow.llm.quality import fit_quality_model, quality_score
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.session import materialize, scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier doesn't reject."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies: four fifths of the five-word shingles alike."""
    # Documents without a doc_id are told apart by their texts, below all real keys.
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))))
    groups = similar_documents(keyed, width=5, percent=80, key="_key")
    copies = groups.where("id != component").select(F.col("id").alias("_key"))
    same_key = Window.partitionBy("_key").orderBy(F.xxhash64("text"))
    firsts = keyed.join(copies, "_key", "left_anti").withColumn("_turn", F.row_number().over(same_key)).where("_turn = 1")
    return firsts.select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten neighbouring words of a benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"), out="_leaks")
    return found.where(F.size("_leaks.spans") == 0).drop("_leaks")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return take_copies(mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    path = scratch_dir(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Jobs over the tables of a text corpus, each a function of (spark, folder).

The folder holds one Parquet dataset for each table: ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.collocations import find_collocations
from tillflow.llm.decontaminate import find_benchmark_items
from tillflow.llm.jaccard_join import similar_documents
from tillflow.llm.line_dedup import remove_repeated_lines
from tillflow.llm.main_text import page_text
from tillflow.llm.mixing import mix_sources
from tillflow.llm.nearest import nearest_neighbours
from tillflow.llm.packing import ID_BYTES, pack_documents
from tillflow.llm.passage_dedup import remove_repeated_passages
from tillflow.llm.quality import fit_quality_model, quality_score
from tillflow.llm.source_audit import audit_sources
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.url_rules import judge_urls
from tillflow.session import scratch_dir, ship_library
from tillflow.sources.tables import read_raw

GOOD_SCORE = 0.7
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1

# Host, path and verdict of each rule.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus's tables, for jobs whose functions run on the executors."""
    ship_library(spark)
    return read_raw(spark, folder, name)


def held_out(key: str = "doc_id"):
    """Marks the quarter of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a classifier fitted on three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place and checksum."""
    path = scratch_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages cut out that an earlier document has too."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "text", F.col("repeats.spans").alias("removed_spans"), F.col("repeats.words").alias("removed_words")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has too, exactly or nearly."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are alike by nine tenths or more."""
    groups = similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"), width=10)
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return found.select("doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"), "leaks.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"), keep=["doc_id"])
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest site rule that fits its URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer, PACKING_END_ID)
    first, size = F.col("piece.place") * ID_BYTES + 1, F.col("piece.length") * ID_BYTES
    return packed.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select(
        F.col("piece.key").alias("doc_id"),
        "piece.start",
        "piece.length",
        F.crc32(F.substring("ids", first.cast("int"), size.cast("int"))).alias("ids_crc32"),
        F.col("piece.key_ids").alias("doc_tokens"),
        "sequence_id",
        F.col("piece.place").alias("offset"),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the others in its language."""
    return audit_sources(read_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return find_collocations(read_table(spark, folder, "documents"))

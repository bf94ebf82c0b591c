"""Jobs over the tables of documents, pages and embeddings, each with its production settings.

Each takes a session and the folder holding the tables and returns one row per input row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import bpe, decontamination, embedding_dedup, html_text, license_scan, minhash, packing, quality, token_alignment, toxicity, url_filter, vector_codes, warc
from roadlake.llm.common import join_spread, stored
from roadlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return tokenizer_file("byte_bpe_50k.json")


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by rules on their address and a classifier."""
    return url_filter.judge(read_table(spark, sf_dir, "pages"))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(read_table(spark, sf_dir, "documents"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their records."""
    archives = stored(warc.write_archives(read_table(spark, sf_dir, "pages")))
    return warc.read_archives(archives).drop("payload")


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer or byte_bpe())


def fold(column: str, folds: int):
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its number as text."""
    return F.crc32(F.encode(F.coalesce(F.col(column).cast("string"), F.lit("")), "UTF-8")) % folds


def labelled(spark: SparkSession, sf_dir: str, label: str, learn, max_rows: int) -> DataFrame:
    """Text and ``label`` of labelled documents for which ``learn`` holds; above ``max_rows``, a sample.

    The sample is drawn from the labels, before they meet the texts, so it is small enough to
    broadcast and no text is shuffled.
    """
    labels = (read_table(spark, sf_dir, "labels").where(learn & F.col(label).isNotNull())
              .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return read_table(spark, sf_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def toxicity_index(spark: SparkSession, sf_dir: str) -> toxicity.Index:
    """Labelled examples from two thirds of the labels; the others are for testing."""
    return toxicity.fit(labelled(spark, sf_dir, "toxic", fold("doc_id", 3) != 1, max_rows=12_000))


def quality_trees(spark: SparkSession, sf_dir: str) -> quality.Trees:
    """A quality model from four fifths of the labels; the others are for testing."""
    return quality.fit(labelled(spark, sf_dir, "quality", fold("doc_id", 5) != 0, max_rows=20_000))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled examples as evidence."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    return toxicity.score(docs, toxicity_index(spark, sf_dir)).drop("text")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    return quality.score(docs, quality_trees(spark, sf_dir)).drop("text")


def extract_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word shingles."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents")).drop("row_id", "group_id")


def deduplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of ten or more words of the benchmark, and of which items."""
    found = decontamination.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def encode_documents(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; digests show that both are whole."""
    ranks_file = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), ranks_file)
    return bpe.decode(encoded, ranks_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight codes for every embedding, and how far they are from it, alone and over all rows of its label."""
    codes, books = vector_codes.compress(read_table(spark, sf_dir, "embeddings"), "label")
    codes = stored(codes)
    numbers = ",".join(map(str, books.entries.ravel().tolist()))
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_spread(codes, labels, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, sf_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    files = a_file or byte_bpe(), b_file or tokenizer_file("piece_bpe_32k.model")
    aligned = stored(token_alignment.align(read_table(spark, sf_dir, "documents"), *files))
    counts = stored(token_alignment.count_links(aligned, *files))
    return token_alignment.score_links(aligned, counts, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")

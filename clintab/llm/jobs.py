"""Named jobs of this subpackage: each is ``(spark, data_dir) -> DataFrame`` over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clintab.llm.clusters import cluster_vectors
from clintab.llm.decontamination import find_benchmark_passages
from clintab.llm.embeddings import near_vectors
from clintab.llm.languages import languages
from clintab.llm.near_copies import near_copies
from clintab.llm.pieces import encode_pieces
from clintab.llm.quality import quality
from clintab.llm.source_audit import audit_sources
from clintab.llm.substrings import remove_substrings
from clintab.llm.suffixes import remove_repeated
from clintab.llm.token_files import token_checksums, write_tokens
from clintab.llm.toxicity import toxicity
from clintab.llm.urls import judge, label_by_host
from clintab.session import scratch_path

#: Closes each document in token files.
END_ID = 1


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model of ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as a table and describe each document from what was written."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "tokens")
    write_tokens(read(spark, data_dir, "documents"), path, definition, END_ID)
    return token_checksums(spark, path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = read(spark, data_dir, "pages")
    return judge(pages, label_by_host(pages))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_copies(read(spark, data_dir, "documents"), 85)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with merge-dropout, checked by decoding them."""
    return encode_pieces(read(spark, data_dir, "documents"), piece_model())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that smaller doc_ids hold too."""
    return remove_repeated(read(spark, data_dir, "documents"), digest=True)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same by looking passages up in full-text indexes."""
    return remove_substrings(read(spark, data_dir, "documents"), digest=True)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors(read(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with how tight each is."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return languages(read(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return audit_sources(read(spark, data_dir, "documents"))

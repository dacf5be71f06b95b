"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, tokenise.

Each stage is ``(spark, docs, data_dir) -> DataFrame``.  Its result is written
as Parquet and read again as the next stage's documents, so a lost executor
never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clintab.llm.decontamination import remove_contaminated
from clintab.llm.jobs import piece_model, read
from clintab.llm.near_copies import remove_near_copies
from clintab.llm.pieces import encode_pieces
from clintab.llm.suffixes import remove_repeated
from clintab.llm.toxicity import remove_toxic
from clintab.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    return remove_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return remove_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds too; ``n_chars`` follows the text."""
    short = remove_repeated(docs)
    return short.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else short


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

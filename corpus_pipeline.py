"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the stage before it has kept and returns a
DataFrame; ``run`` writes each result as Parquet and reads it again, so a lost
executor never costs more than one stage.

    run(spark, "/data/corpus")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit.llm.decontamination import without_passages
from sortiekit.llm.line_dedup import drop_repeated_lines
from sortiekit.llm.ngram_join import linked_documents
from sortiekit.llm.packing import pack_documents
from sortiekit.llm.queries import TOXIC, toxicity_model
from sortiekit.llm.toxicity import toxicity
from sortiekit.sources.tables import read_table
from sortiekit.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity score below the threshold; labels come from the folder's ``labels``."""
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more have; every document stays."""
    return drop_repeated_lines(docs, min_documents=10)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8 or more.

    The one with the smallest id stays, and one row if id and text are repeated.
    Texts without words are near duplicates of nothing and stay.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("row_code"))
    groups = linked_documents(rows, size=5, percent=80, id_column="row_code")
    group = groups.groupBy(F.col("doc_id").alias("row_code")).agg(F.first("component_id").alias("component_id"))
    smallest = (rows.select("row_code", "row.doc_id").distinct().join(group, "row_code").groupBy("component_id")
                .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_code")).alias("first")))
    once = rows.select("row", "row_code").dropDuplicates(["row_code"])
    return once.join(smallest.select(F.col("first.row_code").alias("row_code")), "row_code", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any item of the folder's ``benchmark``."""
    return without_passages(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens; each piece has its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces with their token ids."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, folder))
    return docs

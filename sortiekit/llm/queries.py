"""The corpus operators, each applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit.llm.columns import bounded_sample
from sortiekit.llm.decontamination import passages_in
from sortiekit.llm.fill_in_middle import fill_in_middle, restored_text
from sortiekit.llm.licenses import license_notices
from sortiekit.llm.line_dedup import drop_repeated_lines
from sortiekit.llm.ngram_join import linked_documents
from sortiekit.llm.packing import pack_documents
from sortiekit.llm.personal_data import KINDS, personal_data
from sortiekit.llm.personal_data import fit_on as fit_spans
from sortiekit.llm.piece_tokens import piece_round_trip
from sortiekit.llm.quality_rules import passes, rule_ledger
from sortiekit.llm.shards import assign_shards, even_tree, with_new_shard
from sortiekit.llm.toxicity import TRAINING_DOCUMENTS, ToxicityModel, fit_on, toxicity
from sortiekit.sources.tables import read_table

TOXIC = 0.3
"""Documents with this score or more count as toxic."""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85% of their four-word shingles, directly or through others?"""
    groups = linked_documents(read_table(spark, folder, "documents"), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that ten or more documents have?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_documents=10, report="lines")
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document lie among 40 shards, and where with one shard more?"""
    tree = even_tree(40)
    placed = assign_shards(read_table(spark, folder, "documents"), tree, grown=with_new_shard(tree, "40"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.col("grown_shard").cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents meet the current quality rules, and what was measured?"""
    ledgers = rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    failures = F.col("ledger.failures")
    return ledgers.select("doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
                          "ledger.n_repeat_words", (~passes(failures, 1)).alias("base_failed"), passes(failures, 2).alias("kept"), failures.alias("failures"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """In which training sequence of 2048 tokens does each piece of a document lie?"""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), ranks, capacity=2048, end_id=0)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on labelled documents outside the held-out fold."""
    labels = labels.where(~_held_out()).select("doc_id", "toxic")
    labels = docs.sparkSession.createDataFrame(bounded_sample(labels, "doc_id", TRAINING_DOCUMENTS), labels.schema)
    return fit_on(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is each document, and where?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(F.col("text"), model).alias("toxicity"))
    score = F.col("toxicity.score")
    return scored.select("doc_id", "held_out", score, (score >= TOXIC).cast("int").alias("predicted"), "toxicity.spans")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document have e-mail addresses, network addresses, card and phone numbers?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), fit_spans(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("found.base").cast("binary"), 256).alias("base_sha256"),
                        joined("found.spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark items, and where?"""
    return passages_in(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry which licence notices, and where?"""
    return read_table(spark, folder, "documents").select("doc_id", F.inline(license_notices(F.col("text"))))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How is each document rearranged, so that a model learns to fill in its middle?"""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"), text_column="text", output="example")
    text, form = F.col("example.text"), F.col("example.form")
    return made.select("doc_id", "example.n", form, F.col("example.prefix_units").alias("prefix_chars"),
                       F.col("example.middle_units").alias("middle_chars"), _sha256(text).alias("output_sha256"),
                       _sha256(restored_text(text, form)).alias("restored_sha256"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What are each document's tokens in a vocabulary of merged pieces, and what text do they give back?"""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, folder, "documents").select("doc_id", piece_round_trip(F.col("text"), model).alias("made"))
    return encoded.select("doc_id", F.size("made.ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("made.ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _sha256(F.col("made.text")).alias("decoded_sha256"))

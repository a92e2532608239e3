"""Each operator over the whole table it is meant for: ``(spark, tables_dir)`` to its report."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacework.llm.decontamination import contamination
from pacework.llm.license_rules import license_scan
from pacework.llm.max_score import top_k
from pacework.llm.mixing import mixing_plan
from pacework.llm.permutation_index import nearest
from pacework.llm.reply_trees import conversations, read_turns, unescape
from pacework.llm.simhash import near_duplicates
from pacework.llm.suffix_sort import cut_repeated_bytes
from pacework.llm.token_graph import cut_repeated_words
from pacework.llm.toxicity import toxicity, train


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated 100-byte strings are cut, with a digest of the rest."""
    cut = cut_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated 20-word windows are cut, with a digest of the kept words."""
    cut = cut_repeated_words(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and whether it counts as contaminated."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked to."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, in training order."""
    return mixing_plan(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.try_element_at("due", F.lit(1))["position"].alias("position"), "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of highest whole-number inner product with every fiftieth one, exactly."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names or contains."""
    return license_scan(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity(docs, train(docs, _table(spark, tables_dir, "labels")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format reply trees and digest what reads back from the result.

    Takes columns ``conv_id, node, parent, role, text``.
    """
    def digest(batches):
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["from"] : s["to"]]) for s in loss)
                both = (hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in turns), learned))
                rows.append((len(turns), next(both), len(learned), next(both), len(formatted)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*rows, strict=True))],
                                                 ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations(messages).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

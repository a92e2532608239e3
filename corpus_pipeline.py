"""Turn raw documents into a training stream, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.  The
first gives every row a key, by which all stages decide, so rows that share an
id or have none are documents of their own; the last drops it.  ``run`` writes the
result of each stage to the shared folder and reads it back for the next, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacework.llm.decontamination import contamination
from pacework.llm.mixing import mixing_plan, training_stream
from pacework.llm.simhash import near_duplicates
from pacework.llm.tables import with_row_keys, without, written
from pacework.llm.token_graph import cut_repeated_words
from pacework.llm.toxicity import toxicity, train

#: Column that tells rows apart between the first stage and the last.
KEY = "__row"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents the toxicity classifier does not reject."""
    docs = with_row_keys(docs, "doc_id", KEY)
    # Labels name documents by id, so only rows that have one to themselves can be learned from.
    model = train(docs.filter(F.col(KEY) == F.col("doc_id")), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return without(docs, toxicity(docs, model, id_col=KEY).filter("predicted = 1").select(KEY), KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest key, of each group of near duplicates."""
    return without(docs, near_duplicates(docs, id_col=KEY).filter(F.col(KEY) != F.col("component_id")).select(KEY), KEY)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return cut_repeated_words(docs, id_col=KEY).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no or little benchmark text."""
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=KEY)
    return without(docs, found.filter("contaminated").select(KEY), KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training stream: documents at their positions, as often as their source's weight asks."""
    return training_stream(docs, written(mixing_plan(docs, id_col=KEY)), id_col=KEY).drop(KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs

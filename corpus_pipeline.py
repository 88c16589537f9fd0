"""Preparing a corpus for training, stage by stage.

Each stage is a function of (spark, docs, source_dir) that works on the
documents its predecessor kept; ``source_dir`` holds the ``labels`` and
``benchmark`` tables. Stages return the columns of the documents, but for the
last, which returns the shard table. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back for the next one.

Documents without text, or with few words, end at the quality rules. Repeated
rows are near duplicates, so one of them stays. Null ids, languages and sources
pass through; a null source has a share of the mix like any other. Further
columns are kept up to the last stage, whatever their names. Without documents
every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.decontamination import without_benchmark_text
from tripflow.llm.mixing import mixed_documents
from tripflow.llm.near_duplicates import without_near_duplicates
from tripflow.llm.quality import good_documents
from tripflow.llm.sharding import assign_shards, with_law
from tripflow.llm.tables import read_table, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def split_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return with_law(assign_shards(docs))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", split_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard table of a source folder's documents after all stages."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

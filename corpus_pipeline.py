"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return exactly the columns of ``docs``, regardless of their
names. Every stage processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from fillbook.llm.corpus import read_table, store
from fillbook.llm.corpus_queries import SHARDS
from fillbook.llm.decontamination import drop_contaminated
from fillbook.llm.jaccard_join import drop_near_duplicates
from fillbook.llm.mixing import mix_documents
from fillbook.llm.quality_rules import filter_by_quality
from fillbook.llm.sharding import Layout, reshard
from fillbook.sources.scratch import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped. Null ids and sources are allowed, values exactly at a threshold pass, and
    duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Null ids sort last, identical rows are reduced to one, and null or blank texts are not treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, that contain a ``benchmark`` table item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, weighting by the square root of byte size, then shuffle.

    Null is treated as a separate source, and rows with the same id and text are sampled the same number of times.
    """
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including null and duplicate rows.

    Existing columns with those names are overwritten.
    """
    return reshard(
        Layout.of(docs), SHARDS, new_scratch_path(spark, "shards")
    ).layout.read()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is stored as Parquet, which the next stage reads."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs, _ = store(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)

"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
their columns as they were. The last one adds ``taken``, the number of words that the mix
takes from a document; above the document's size it is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.decontamination import contamination
from firmlink.llm.exact_dedup import exact_groups, one_space
from firmlink.llm.jaccard_join import one_of_each_group
from firmlink.llm.mixing import mix, word_count
from firmlink.llm.quality import learned_quality, quality_score
from firmlink.session import materialize
from firmlink.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than bad."""
    model = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_groups(docs, one_space(F.col("text")), carry=docs.columns).where("kept").select("carried.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 of its runs of five words."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a run of benchmark words."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), carry=docs.columns)
    return found.where("n_hit = 0").select("carried.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words ``taken`` from each."""
    mixed = mix(docs, word_count(F.col("text")), carry=docs.columns).where("taken > 0")
    return mixed.select(*[F.col("carried")[c].alias(c) for c in docs.columns if c != "taken"], "taken")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "stage")
    return docs

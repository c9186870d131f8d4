"""Cleaning of a document collection for language-model training.

Each stage takes the documents that the one before it kept, and all but the last
return documents again. ``run`` stores every stage's result and reads it back,
so a job that loses an executor goes on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import decontamination, near_duplicates, quality, repeated_passages, segmentations
from ledgerkit.llm.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.quality_scores(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), carry=True)
    return scores.where("predicted = 1").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each id that is kept."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once; those of which nothing is left go."""
    cuts = repeated_passages.repeated_passages(docs, length=51, head=25, words=True).select("text_key", "kept_text")
    text = F.coalesce("kept_text", "text")
    kept = (docs.withColumn("text_key", repeated_passages.text_key()).join(cuts, "text_key", "left")
            .where("kept_text is null or trim(kept_text) != ''"))
    columns = {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars"))
               .otherwise(F.length("kept_text")).cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), carry=True)
    return found.where("size(items) = 0").select("document.*")


def segment(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled segmentations of the documents that are left."""
    return segmentations.sampled_segmentations(docs, segmentations.default_model())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base_dir))
    return docs

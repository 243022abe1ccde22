"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is stored before the next one
starts, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.llm import decontamination, packing, pseudonyms, quality, queries, similarity
from drivelog.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score_quality(docs, model).where(F.col("score") >= queries.LEAST_QUALITY).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent."""
    groups = similarity.similar_documents(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark).select(*docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal values."""
    key = spark.conf.get(queries.KEY_SETTING, queries.TRIAL_KEY)
    return pseudonyms.pseudonymise(docs, key).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_values", hide_personal_values),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

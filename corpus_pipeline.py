"""From raw documents to a training corpus.

Each stage reads what the stage before it wrote. The last table holds the documents to
train on, with the number of words to use of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import contamination, duplicates, lines, mixing, quality
from paddock.session import fresh_path


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose nearest labelled neighbours are of low quality."""
    return quality.keep_good(docs, quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that three documents or more share, but for the newest document's."""
    shorter = lines.drop_lines(docs, lines.line_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return shorter
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the newest document of each group of copies and near copies.

    Line removal has taken the lines that near copies share from all but the newest, which makes the rest
    look less alike. So documents also count as near copies if they were so before.
    """
    return duplicates.keep_one(docs, newest=True, earlier=spark.read.parquet(f"{sf_dir}/documents.parquet"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents with benchmark passages."""
    return contamination.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words from each source by its weight."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Every stage's table is written below the session's checkpoint folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The operators applied to the tables of an archive folder.

Each function takes ``(spark, base_path)`` and returns a DataFrame over the whole of
its table. Tables are ``<base_path>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import contamination, duplicates, language, lines, mixing, pages, quality, search, tokens, urls

URL_RULES = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def line_dedup(spark: SparkSession, base_path: str) -> DataFrame:
    """What line removal leaves of each document: line counts and the kept text's SHA-256."""
    docs = _table(spark, base_path, "documents").select("doc_id", "text")
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    docs = docs.withColumn("n_lines", n_lines.cast("long"))
    kept = lines.drop_lines(docs, lines.line_bitmaps(docs), dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def url_filter(spark: SparkSession, base_path: str) -> DataFrame:
    """Every page judged by the crawl's allow and block rules."""
    return urls.judge(_table(spark, base_path, "pages"), spark.sql(URL_RULES))


def benchmark_overlap(spark: SparkSession, base_path: str) -> DataFrame:
    """How much of each document stems from benchmark items."""
    docs = _table(spark, base_path, "documents").select("doc_id", "text")
    found = contamination.find(docs, _table(spark, base_path, "benchmark"))
    return contamination.verdicts(found).drop("text")


def nearest_vectors(spark: SparkSession, base_path: str) -> DataFrame:
    """The five largest inner products for every vector whose id is divisible by 50."""
    vectors = search.quantised(_table(spark, base_path, "embeddings"))
    return search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def source_mix(spark: SparkSession, base_path: str) -> DataFrame:
    """How many words a mix of all sources, half as large again as the corpus, takes of each document."""
    return mixing.mix(_table(spark, base_path, "documents"))


def page_text(spark: SparkSession, base_path: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(_table(spark, base_path, "pages"))


def _held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def quality_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, base_path, "documents").select("doc_id", "text"), _table(spark, base_path, "labels")
    scored = quality.score(docs, quality.learn(docs, labels.where(~_held_out(3))))
    return scored.select("doc_id", _held_out(3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, base_path: str) -> DataFrame:
    """How likely every document is to a language model of four fifths of the corpus."""
    docs = _table(spark, base_path, "documents").select("doc_id", "text", _held_out(5).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    scored = language.score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """How many tokens every document has."""
    return tokens.count_tokens(_table(spark, base_path, "documents"), tokens.load_vocabulary())


def near_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """The class of every document: its copies and near copies share one."""
    return duplicates.classes(_table(spark, base_path, "documents"))

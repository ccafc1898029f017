"""The corpus operators applied to whole stored tables.

Every function takes a session and the folder of the tables and returns one row
for each row (or piece) of its main table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm import decontaminate, embedding_links, jaccard_join, language_model, licences, packing, quality, search, secrets, storage, token_files, toxicity, url_rules, whitening
from burstwatch.sources.tables import table_path

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of ten-word passages of benchmark items."""
    found = decontaminate.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _remainder(n: int) -> Column:
    """The CRC-32 of the document id's text, modulo ``n``; it deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _scored(scores: DataFrame, score: str, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col(score) >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(score).alias("score"), predicted, *more)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three of four folds of the labels."""
    documents, held_out = _table(spark, tables_dir, "documents"), _remainder(4) == 2
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels"), ~held_out)
    return _scored(toxicity.score_toxicity(documents.select("doc_id", "text", "lang"), model), "toxicity", held_out, "threshold")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from four of five folds of the labels."""
    documents, held_out = _table(spark, tables_dir, "documents"), _remainder(5) == 0
    model = quality.fit_quality(documents, _table(spark, tables_dir, "labels"), ~held_out)
    return _scored(quality.score_quality(documents.select("doc_id", "text"), model), "quality", held_out)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document: exact places of the base phrases, and all labels with a score."""
    found = licences.scan_notices(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = F.array_sort(F.array_distinct(F.concat("base_labels", F.transform("notices", lambda n: n["label"]))))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base_starts").cast("long").alias("n_base"),
        F.array_min("base_starts").alias("first_word"),
        F.array_max("base_starts").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest for the base kinds, and all spans."""
    found, _ = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(secrets.BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secrets.BASE_RULES
    ]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_similar_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.98."""
    return embedding_links.link_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.98)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a model learned from nine of ten folds."""
    held_out = _remainder(10) == 0
    scores = language_model.score_documents(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_files_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents, written to compressed files and read back."""
    path = storage.new_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their sixteen directions of largest variance, scaled to variance 1."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=16)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=10)

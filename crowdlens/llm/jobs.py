"""Jobs over the document tables of a folder: ``documents``, ``benchmark`` and ``labels``.

Each takes ``(spark, folder)``, runs an operator over a whole table and returns
one row per document, or per match where the docstring says so.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import (
    bpe, decontamination, hard_negatives, language, near_duplicates, outliers, personal_data, phrases, quality,
    repeated_passages, token_counts, top_k, toxicity,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def ranks_path(tokenizers: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return f"{tokenizers or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return decontamination.find_benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and choice of every document.

    Grades combine two labels: 0 for poor texts, 1 for good but toxic ones, 2
    for good ones. Documents likely to be good at all (grade 1) are selected.
    """
    grades = read_table(spark, folder, "labels").select("doc_id", F.expr("quality * (2 - toxic)").alias("grade"))
    docs = read_table(spark, folder, "documents")
    return quality.grade_quality(docs, quality.learn_quality(docs, grades), good=1)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned outside the first of five folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where(fold(5) != 0)))
    return scores.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *[F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 80 % similar or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of an earlier place, without it."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and verdict of every document."""
    return outliers.reject_outliers(read_table(spark, folder, "documents"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the third of four folds."""
    docs = read_table(spark, folder, "documents")
    found = language.identify_language(docs, language.learn_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "bits", "rejected")


def edited_token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document before and after its personal data is masked."""
    return token_counts.recount_tokens(read_table(spark, folder, "documents"), personal_data.redactions,
                                       ranks_path(tokenizers))


def token_ids_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return bpe.tokenize(read_table(spark, folder, "documents"), ranks_path(tokenizers), digests=True)


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by exact inner product."""
    rows = read_table(spark, folder, "embeddings")
    return top_k.top_k(rows, rows.where("vec_id % 50 = 0"), count=5)


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; the label of every seventh is moved on by one,
    so that the classes overlap."""
    rows = read_table(spark, folder, "embeddings").withColumn("label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents")).select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("amount").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"),
        F.col("words").alias("n"), "score")

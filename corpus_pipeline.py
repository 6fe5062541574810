"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before kept, as a table with the
columns of ``documents``, and works on all of them. The last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import bpe, decontamination, language, near_duplicates, personal_data
from crowdlens.llm.jobs import ranks_path, read_table
from crowdlens.llm.tables import scratch_tables, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language they could be in.

    A null text has no letters. Without any language label only the letters count.
    """
    return language.keep_known_languages(docs, language.learn_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; documents without an id or text stay."""
    leaks = decontamination.find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text. Null stays null."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; null and empty texts have none."""
    return bpe.tokenize(docs, ranks_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each written before the next.

    What a stage wrote for its own use is removed at its end, together with the
    documents that it read from the stage before. Each stage takes null and very
    long texts, null and repeated ids, an empty table and columns of any name.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        with scratch_tables(spark) as made:
            made += [before] if before else []
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            before = made.pop()
    return STAGES[-1][1](spark, docs, sf_dir)

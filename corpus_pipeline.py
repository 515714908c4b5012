"""The corpus pipeline: from raw documents to token files, stage by stage.

Each stage reads what its predecessor wrote, so a failed run resumes from
stored tables and no stage recomputes another's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercata.llm.decontamination import cut_benchmark_passages
from mercata.llm.mixing import mix_sources
from mercata.llm.near_duplicates import keep_one_of_each
from mercata.llm.repetition import drop_repetitive
from mercata.llm.tables import read_table
from mercata.llm.token_files import write_and_read
from mercata.session import new_folder

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_repetitive),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_and_read),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``; returns what the last one does."""
    docs = read_table(spark, root, "documents")
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

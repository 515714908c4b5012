"""Reading the text tables, and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import new_folder, storage_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame, files: int | None = None) -> DataFrame:
    """The rows of ``frame``, computed once and kept in the shared folder.

    Later steps read the stored rows, so a lost executor costs no earlier work.
    A small result names the number of ``files`` it is gathered into.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(frame.sparkSession))
    return (frame.repartition(files) if files else frame).checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`saved`, as a compressed table; for rows as many as the corpus has passages."""
    path = new_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns named by position, and the new names of ``names``.

    Steps that add columns work on this form, so that no column of the caller
    can clash with theirs; ``toDF(*docs.columns)`` gives the names back.
    """
    plain = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*plain), [plain[docs.columns.index(n)] for n in names]


def with_row_ids(docs: DataFrame, purpose: str) -> DataFrame:
    """``docs``, stored, with a number ``row`` that no two rows share.

    Documents may lack an id or share one; a stored number names a single row
    and stays the same however often the table is read.
    """
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), purpose)

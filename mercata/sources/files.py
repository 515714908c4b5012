"""Landed source files: listing, peeking and loading into raw tables.

Three formats arrive:

* comma CSV with one header line, optional double quotes (a quote inside a
  field is doubled), empty field read as NULL - bound by position to a
  fixed all-string schema; a malformed row fails the load;
* plain text lines (the review export), one raw line per row, a blank line
  being NULL;
* a JSON array of objects, one raw row per element keeping the element's
  text.

CSV and line files are read splittably in parallel, and so is a JSON array with
one element per line; any other array layout is read whole per file, which
suits only modest files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from mercata.sources.specs import SOURCES, SourceSpec


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` (recursively) with their size in bytes.

    Only file metadata is read; the content column is pruned.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("path").alias("PATH"), F.col("length").alias("SIZE_BYTES"),
                F.col("modificationTime").alias("MODIFIED"))
        .orderBy("PATH")
    )


def peek_file(spark: SparkSession, path: str, ncols: int = 3, n: int = 5, sep: str = ",") -> DataFrame:
    """The first ``ncols`` fields of ``n`` lines of a delimited file, without a schema.

    Nothing is loaded beyond the lines shown: the scan stops after ``n`` rows.
    """
    df = spark.read.option("header", "false").option("sep", sep).csv(path)
    cols = df.columns[:ncols]
    return df.select(*cols).limit(n)


def read_csv_raw(spark: SparkSession, path: str, spec: SourceSpec, multiline: bool = False) -> DataFrame:
    """A comma CSV source bound by position to its all-string schema.

    The header line is skipped, not matched.  ``multiline`` allows quoted
    line breaks but stops the file from being split across tasks.
    """
    return (
        spark.read.schema(spec.schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )


def read_raw_lines(spark: SparkSession, path: str, column: str = "raw_line") -> DataFrame:
    """One row per line; no header is skipped and a blank line is NULL."""
    return spark.read.text(path).select(F.nullif(F.col("value"), F.lit("")).alias(column))


def read_json_array(spark: SparkSession, path: str, column: str = "raw_data") -> DataFrame:
    """One row per element of a JSON array file of objects, holding the element's text.

    With one whole object on every line, between brackets and commas, the
    file is read in parallel and each text stays as it is.  Any other layout
    is read whole by the JSON reader; a malformed array fails the load.
    """
    value = F.col("value")
    lines = spark.read.text(path).select(F.regexp_replace(value, r"^\s*[\[,]|[,\]]\s*$", "").alias(column)).where(F.trim(column) != "")
    # A line counts as one element only where it makes an array of one.
    single = F.trim(column).startswith("{") & (F.json_array_length(F.concat(F.lit("["), column, F.lit("]"))) == 1)
    if lines.where(~F.coalesce(single, F.lit(False))).isEmpty():
        return lines
    elements = F.from_json(value, ArrayType(StringType()), {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(F.explode(elements).alias(column))


def read_source(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """The landed file of ``spec`` under ``folder`` as a raw table."""
    path = f"{folder.rstrip('/')}/{spec.file_name}"
    if spec.fmt == "csv":
        return read_csv_raw(spark, path, spec)
    if spec.fmt == "lines":
        return read_raw_lines(spark, path, spec.columns[0])
    return read_json_array(spark, path, spec.columns[0])


def load_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All raw tables from the landed files under ``folder``."""
    return {name: read_source(spark, folder, spec) for name, spec in SOURCES.items()}

"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_run_dir
from shopflow.sources.tables import read_table

#: White space as the corpus operators see it: the ASCII blanks.
BLANKS = " \t\n\x0b\x0c\r"
BATCH_ROWS = 2000


def use_small_batches(spark: SparkSession) -> None:
    """Send at most 2000 rows at once to Python, since texts are long and a batch is held whole."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the written table.

    Later stages read the files, so a lost executor costs no recomputation of
    what lies before them.
    """
    use_small_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """Number of a document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds

"""Stored tables: date-partitioned Parquet folders with keyed upserts.

An upsert rewrites only the partitions a batch touches.  The merged rows of
those partitions are first written to a staging folder beside the table and
then swapped in with dynamic partition overwrite, because Spark cannot read
and overwrite the same files in one job.  Per key the row with the largest
ordering columns wins, so replaying a batch, or a late batch carrying older
rows, leaves the table unchanged.  A swap that was cut short is finished from
the staged rows before the next batch is merged; staged rows whose own write was cut
short are left out, as the table is then still whole.  A partition whose last row goes
keeps one marker row with an empty key, which readers leave out; a new table gets
one as well, so that it can be read before its first row comes.  One writer per
table is assumed.

Tables that only grow take each batch once, in partitions of its own
(:func:`append_batch`), and their readers reduce copies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write to ``path`` finished; Spark then leaves an empty marker file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a stored table; the first column belongs to the key and is null in markers only."""
    df = spark.read.parquet(path)
    return df.where(F.col(df.columns[0]).isNotNull())


def read_partition(spark: SparkSession, path: str, partition_col: str, value) -> DataFrame:
    """Rows of one partition value; the filter prunes the folder listing to that partition."""
    return read_stored(spark, path).where(F.col(partition_col) == F.lit(value).cast("date"))


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    if not table_exists(df.sparkSession, path):
        fields = StructType([df.schema[c] for c in partition_cols])
        start = [_dt.date(1970, 1, 1) if isinstance(f.dataType, DateType) else 0 for f in fields]
        df = df.unionByName(df.sparkSession.createDataFrame([tuple(start)], fields), allowMissingColumns=True)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def staged(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for a batch that reads it several times; the next batch replaces it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_batch(df: DataFrame, path: str, partition_col: str, batch_id: int) -> None:
    """Add one batch's rows; writing the batch again replaces them.  The first column may not be null."""
    write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, partition_col, "batch_id")


def latest_per_key(rows: DataFrame, key_cols, order_cols) -> DataFrame:
    """Per key the row with the largest ``order_cols``; map-side combined before the shuffle."""
    payload = [c for c in rows.columns if c not in key_cols]
    best = F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_best")
    return rows.groupBy(*key_cols).agg(best).select(*key_cols, "_best.*").select(*rows.columns)


def earliest_per_key(rows: DataFrame, key_cols, order_cols) -> DataFrame:
    """Per key the row with the smallest ``order_cols``."""
    payload = [c for c in rows.columns if c not in key_cols]
    best = F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_best")
    return rows.groupBy(*key_cols).agg(best).select(*key_cols, "_best.*").select(*rows.columns)


def _partition_filter(partition_col: str, values) -> F.Column:
    """Rows of the listed partition values (NULL included when listed); prunes the file listing."""
    present = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(partition_col).isNull()
    return cond


def _finish_swap(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put partitions in place whose rows were staged in full but not swapped in."""
    staging = f"{path.rstrip('/')}_staging"
    if is_complete(spark, staging) and not (left := spark.read.parquet(staging)).isEmpty():
        write_partitions(left, path, partition_col)


def _swap(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, values) -> None:
    """Stage ``rows`` and put them in place of the partitions ``values``."""
    staging = f"{path.rstrip('/')}_staging"
    rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    written = {r[0] for r in staged.select(partition_col).distinct().collect()}
    emptied = [(value,) for value in values if value not in written]
    markers = spark.createDataFrame(emptied, StructType([staged.schema[partition_col]]))
    write_partitions(staged.unionByName(markers, allowMissingColumns=True), path, partition_col)
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(staging)


def rewrite(spark: SparkSession, path: str, partition_col: str, touched, change) -> None:
    """Replace the partitions that hold a row of ``touched(rows)`` by ``change(rows)``; the others are not read again."""
    _finish_swap(spark, path, partition_col)
    rows = read_stored(spark, path)
    values = [r[0] for r in touched(rows).select(partition_col).distinct().collect()]
    if values:
        _swap(spark, change(rows.where(_partition_filter(partition_col, values))), path, partition_col, values)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key_cols,
    partition_col: str,
    order_cols,
    reduce=None,
    deletes: DataFrame | None = None,
    keys_move: bool | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path`` by key.

    ``reduce(rows)`` combines all candidate rows into one per key; it defaults
    to keeping the row with the largest ``order_cols``.  Stored rows of keys in
    ``deletes`` are removed first, so a batch row of such a key always stays; when
    ``deletes`` carries the partition column, their partitions need no lookup.  Only the partitions
    that a batch row lands in, or that hold a batch or deleted key, are read
    and rewritten.  ``keys_move`` says whether a key can change partition
    (by default: when the partition column is not part of the key); only
    then are the stored keys looked up across the table, so that a moved key
    is removed from its old partition.  An empty batch without deletes
    changes nothing.
    """
    key_cols = list(key_cols)
    if keys_move is None:
        keys_move = partition_col not in key_cols
    reduce = reduce or (lambda rows: latest_per_key(rows, key_cols, order_cols))
    batch = batch.select(*sorted(batch.columns, key=lambda c: (c == partition_col, c not in key_cols)))
    _finish_swap(spark, path, partition_col)
    if not table_exists(spark, path):
        write_partitions(reduce(batch), path, partition_col)
        return
    stored = read_stored(spark, path).select(*batch.columns)
    keys = batch.select(*key_cols).distinct()
    parts = batch.select(partition_col)
    gone = None
    lookup = keys if keys_move else None
    if deletes is not None:
        gone = deletes.select(*key_cols).distinct()
        if partition_col in deletes.columns:
            parts = parts.unionByName(deletes.select(partition_col))
        else:
            lookup = gone if lookup is None else lookup.unionByName(gone)
    if lookup is not None:
        parts = parts.unionByName(stored.join(lookup, key_cols, "left_semi").select(partition_col))
    # The touched partition values are few (days or buckets of one batch).
    values = [r[0] for r in parts.distinct().collect()]
    if not values:
        return
    in_touched = stored.where(_partition_filter(partition_col, values))
    if gone is not None:
        in_touched = in_touched.join(gone, key_cols, "left_anti")
    _swap(spark, reduce(in_touched.unionByName(batch)), path, partition_col, values)


def with_document_keys(batch: DataFrame, id_col: str, key_col: str, batch_id: int) -> DataFrame:
    """Add ``key_col``: the document id, or for rows without one a stable generated key.

    A generated key comes from the batch id and the row's content; identical
    rows of one batch are numbered, so each keeps its own document and a
    replay of the batch reproduces the same keys.  ``id_col`` is unchanged.
    """
    content = F.sha2(F.to_json(F.struct(*[c for c in batch.columns if c != id_col])), 256)
    w = Window.partitionBy("_content").orderBy("_content")
    lacking = batch.where(F.col(id_col).isNull()).withColumn("_content", content)
    numbered = lacking.withColumn("_n", F.row_number().over(w))
    auto = F.concat_ws("-", F.lit(f"auto{batch_id}"), F.col("_content"), F.col("_n").cast("string"))
    with_auto = numbered.withColumn(key_col, auto).drop("_content", "_n")
    keyed = batch.where(F.col(id_col).isNotNull()).withColumn(key_col, F.col(id_col))
    return keyed.unionByName(with_auto)

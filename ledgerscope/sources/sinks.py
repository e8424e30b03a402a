"""Writers: snapshot tables, append-only history, CSV exports and the job workspace.

Outputs live in a workspace folder. On a cluster it is the shared folder named by
``ledgerscope.warehouse`` or, failing that, a folder below ``spark.checkpoint.dir``;
a private temporary folder is created only when the session names neither (local runs).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "ledgerscope.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none, a local run gets a new temporary folder; a cluster run
    stops with an error, since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerscope-ckpt-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the snapshots, models and history that jobs over ``data_dir`` write.

    One folder per application and input folder, so that separate runs over different
    inputs never read each other's tables.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = f"{checkpoint_root(spark)}/ledgerscope/{spark.sparkContext.applicationId}"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


def overwrite_snapshot(df: DataFrame, path: str, date_of: str | None = None,
                       cluster_by: str | None = None) -> DataFrame:
    """Replace the snapshot at ``path`` and return it read back.

    With ``date_of`` the table is partitioned by the UTC date of that timestamp column
    (stored as ``<date_of>_date``) and sorted by ``cluster_by`` inside each file, so that
    readers prune by date and skip row groups by key. Rows are brought together by date, and
    adaptive execution splits large dates, so the number of files follows the size of the data.
    """
    spark = df.sparkSession
    out = df
    part_col = None
    if date_of:
        part_col = f"{date_of}_date"
        out = out.withColumn(part_col, F.to_date(F.col(date_of))).hint("rebalance", F.col(part_col))
        sort_cols = [part_col] + ([cluster_by] if cluster_by else [])
        out = out.sortWithinPartitions(*sort_cols)
        out.write.mode("overwrite").partitionBy(part_col).parquet(path)
    else:
        if cluster_by:
            out = out.sortWithinPartitions(cluster_by)
        out.write.mode("overwrite").parquet(path)
    back = spark.read.schema(out.schema).parquet(path)
    return back.select(*[c for c in df.columns])


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only Parquet table."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export a small report as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                               ignoreTrailingWhiteSpace=False)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None

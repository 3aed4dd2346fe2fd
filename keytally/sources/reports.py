"""Tab-separated report sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_tsv_report(df: DataFrame, path: str, order_by: Sequence[str],
                     columns: Sequence[str] | None = None, num_files: int = 1) -> None:
    """Write ``df`` as ``col1 TAB col2 ...`` lines sorted by ``order_by``.

    No header and no quoting.  Fails with ``PATH_ALREADY_EXISTS`` before
    writing anything when ``path`` exists.  A ``_SUCCESS`` marker is written
    beside the part files.

    With ``num_files=1`` one sorted part file is written, which suits reports
    whose size is bounded by their keys (keyword counts).  For reports that
    grow with the data (a word count over a large corpus) pass a larger
    ``num_files``: rows are range-partitioned on the sort key, so every part
    file is sorted and the part files in name order form the sorted report,
    with the sort spread over that many tasks.
    """
    columns = list(columns or df.columns)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    if num_files <= 1:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        out = df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)
    out.select(line).write.mode("errorifexists").text(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

"""A roster table laid out for comparing snapshots: one partition per file, bucketed by employee.

All rows of an employee lie in the same bucket of every file, so what groups or
joins by ``empid`` reads its buckets where they are and moves no roster rows, and
the newest files are known from the list of partitions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, KEY = "file", "empid"


class SnapshotTable:
    """The table at ``path``, a folder that all executors share.

    Opening an existing path continues it; ``like`` gives its columns and
    ``buckets`` must be the number it was made with (aim at 100 to 500 MB a bucket
    and file)."""

    def __init__(self, spark: SparkSession, path: str, like: DataFrame, buckets: int = 16):
        self.spark, self.buckets = spark, buckets
        self.name = "roster_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
        columns = ", ".join(f"`{c}` {kind}" for c, kind in like.dtypes if c != VERSION)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {VERSION} STRING) USING parquet PARTITIONED BY ({VERSION}) "
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def files(self) -> list[str]:
        """Names of the stored files, newest first."""
        return sorted((r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()), reverse=True)

    def load(self, rows: DataFrame) -> None:
        """Add the files of ``rows``; a file that is there already is replaced."""
        mode, conf = "spark.sql.sources.partitionOverwriteMode", self.spark.conf
        before = conf.get(mode)
        conf.set(mode, "dynamic")
        try:
            rows.select(*self.spark.table(self.name).columns).repartition(self.buckets, KEY).write.insertInto(self.name, overwrite=True)
        finally:
            conf.set(mode, before)

    def latest(self, count: int = 2) -> DataFrame:
        """Rows of the newest files; other partitions are not read."""
        return self.spark.table(self.name).filter(F.col(VERSION).isin(self.files()[:count]))

    def forget(self) -> None:
        """Remove the table's name from the catalog; its files stay, and opening the path again continues it."""
        self.spark.sql(f"DROP TABLE {self.name}")

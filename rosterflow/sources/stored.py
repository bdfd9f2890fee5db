"""Tables that jobs maintain: each run reads what the last one published.

A table is a folder with data and a list of published versions. A version names
the folder of each part of the table (one part, or one per month or quarter), so
a run rewrites only the parts it changes. New data stays unseen until
:meth:`StoredTable.publish` adds the next version in one step; a run that ends
before that changes nothing, and of two runs that started from the same version
only one can publish."""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE = "whole"


class PublishConflict(RuntimeError):
    """Another run has published a version since this one started."""


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self.staged: dict[str, str] = {}
        versions = sorted(name for name in self._names(f"{self.path}/versions") if name.endswith(".json"))
        self.number = int(versions[-1].removesuffix(".json")) if versions else 0
        self.parts: dict[str, str] = json.loads(spark.read.text(f"{self.path}/versions/{versions[-1]}", wholetext=True).first()[0]) if versions else {}

    def _names(self, folder: str) -> list[str]:
        path = self._hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []

    def read(self, schema: StructType) -> DataFrame:
        """The published rows; none before the first version."""
        if not self.parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*sorted(self.parts.values()))

    def current(self, first: DataFrame) -> DataFrame:
        """The published rows, or ``first`` while there is no version."""
        return self.read(first.schema) if self.number else first

    def stage(self, rows: DataFrame, part: str = WHOLE) -> DataFrame:
        """Store the new rows of one part without publishing them."""
        self.staged[part] = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.write.parquet(self.staged[part])
        return self.spark.read.schema(rows.schema).parquet(self.staged[part])

    def adopt(self, folder: str, part: str = WHOLE) -> None:
        """Stage rows that a job has already written to ``folder``."""
        self.staged[part] = folder

    def stage_parts(self, rows: DataFrame, column: str) -> DataFrame:
        """Store ``rows`` with one part for each value of ``column``; parts without rows stay as they are."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.withColumn("part", rows[column]).write.partitionBy("part").parquet(folder)
        found = {name: f"{folder}/{name}" for name in self._names(folder) if name.startswith("part=")}
        self.staged |= found
        return self.spark.read.schema(rows.schema).parquet(*sorted(found.values())) if found else rows.limit(0)

    def publish(self) -> None:
        """Make all staged parts current in one step."""
        folder = f"{self.path}/versions"
        draft, final = self._hadoop.fs.Path(f"{folder}/{uuid.uuid4().hex}.draft"), self._hadoop.fs.Path(f"{folder}/{self.number + 1:08d}.json")
        conf = self.spark._jsc.hadoopConfiguration()
        parts = self.parts | self.staged
        out = draft.getFileSystem(conf).create(draft, False)
        out.write(bytearray(json.dumps(parts, sort_keys=True).encode()))
        out.close()
        # A rename that does not overwrite fails if the version exists.
        rename = getattr(self._hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            self._hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            raise PublishConflict(f"{self.path}: version {self.number + 1} exists") from None
        self.number, self.parts, self.staged = self.number + 1, parts, {}



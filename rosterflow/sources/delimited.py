"""Tab-separated exports to CSV.

NUL characters are removed from every field before conversion (spreadsheet
exports sometimes pad with them). Fields are split by Spark's CSV reader with a
tab separator, so quoted fields that contain newlines parse when
``multi_line`` is set; the output uses the same pandas-compatible CSV options
as the import exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.exports import CSV_OPTIONS

NUL = "\u0000"


def read_tsv(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False) -> DataFrame:
    reader = spark.read.option("sep", "\t").option("header", "true").option("escape", '"').option("multiLine", str(multi_line).lower())
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*[c.replace(NUL, "") for c in df.columns])


def remove_nul(df: DataFrame) -> DataFrame:
    return df.select(*[F.replace(F.col(f"`{c}`"), F.lit(NUL), F.lit("")).alias(c) if t == "string" else F.col(f"`{c}`")
                       for c, t in df.dtypes])


def tsv_to_csv(spark: SparkSession, src: str, dst: str, multi_line: bool = False) -> DataFrame:
    """Convert the tab-separated files under ``src`` to CSV under ``dst`` and
    return the converted rows read back."""
    clean = remove_nul(read_tsv(spark, src, multi_line=multi_line))
    clean.write.mode("errorifexists").options(**CSV_OPTIONS).csv(dst)
    return spark.read.options(**CSV_OPTIONS).schema(clean.schema).csv(dst)

"""Roster snapshot reports and the value-level cleaning tables the change jobs
rely on: file periods, latest files, churn, new field values, row validation,
ZIP, address-case, name and local parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.codes import dues_local, local_district, roster_local, union_of
from rosterflow.functions.dates import period_from_file
from rosterflow.functions.text import address_case, is_whole_number, pad_zip, split_last_space, strip_ws
from rosterflow.operators.sets import union_by_name
from rosterflow.operators.sites import roster_label, union_rows
from rosterflow.operators.snapshots import current_snapshot, current_version, first_seen, latest_versions, version_pairs
from rosterflow.session import run_folder
from rosterflow.sources.tables import Tables

NEW_VALUE_FIELDS = ["work_location", "local"]


def file_periods(roster: DataFrame) -> DataFrame:
    """Month, row count and distinct union employees of every snapshot file."""
    return roster.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("unionname") == "UCW", F.col("empid"))).alias("union_employees"),
    ).select("file", period_from_file("file").alias("period"), "rows", "union_employees")


def churn_by_file(roster: DataFrame) -> DataFrame:
    """Added, removed and kept union employees for each consecutive pair of files.

    Each employee's files are put in order, so that one is kept where the file
    before is the predecessor. The others of the two files were added or
    removed. Rows are dealt by employee over all shuffle partitions: names of
    files and ids compress so well that partitions merged by their size would
    hold very many rows."""
    parts = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    present = union_rows(roster).filter(F.col("empid").isNotNull()).select("file", "empid").repartition(parts, "empid")
    before = F.lag("file").over(Window.partitionBy("empid").orderBy("file"))
    steps = present.withColumn("before", before).filter("NOT file <=> before").groupBy("file", "before").agg(F.count("*").alias("n"))
    # From here on there are only a few rows per file.
    counts = version_pairs(roster.select("file").distinct()).join(steps, "file", "left").groupBy("file", "previous_file").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("people"),
        F.coalesce(F.sum(F.when(F.col("before") == F.col("previous_file"), F.col("n"))), F.lit(0)).alias("kept"))
    return counts.withColumn("previous", F.lag("people").over(Window.orderBy("file"))).filter("previous_file IS NOT NULL").select(
        "file", "previous_file", (F.col("people") - F.col("kept")).alias("added"), (F.col("previous") - F.col("kept")).alias("removed"), "kept")


def new_field_values(roster: DataFrame) -> DataFrame:
    """Site labels and locals on current union rows that no other file's union rows had."""
    rows = union_rows(roster)
    long = rows.select(
        "file",
        F.inline(F.array(
            F.struct(F.lit("work_location").alias("field"), roster_label().alias("value")),
            F.struct(F.lit("local").alias("field"), F.col("unionlocal").alias("value")),
        )),
    )
    return first_seen(long, ["field", "value"], current=current_version(roster))


def new_field_lists(roster: DataFrame, fields: list[str] = NEW_VALUE_FIELDS) -> DataFrame:
    """One sorted list of new non-null values per field, empty lists included."""
    spark = roster.sparkSession
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    lists = new_field_values(roster).filter(F.col("value").isNotNull()).groupBy("field").agg(
        F.sort_array(F.collect_set("value")).alias("values")
    )
    return names.join(lists, "field", "left").select(
        "field", F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values")
    )


def validate_rows(roster: DataFrame) -> DataFrame:
    """Current rows grouped into identical copies, with the reasons each copy
    is unusable and the number of rows (``rows``) it stands for.

    Reasons, in order: ``empid_missing``, ``work_state_unknown``,
    ``work_address_missing``, ``zip_invalid``, ``duplicate_row`` (second and
    later copies of an identical row). Identical rows are counted with a
    partial aggregate rather than ranked in a window, so a heavily repeated
    row never lands in one task. Each group gives its first copy (``rows`` =
    1) and, when repeated, one entry for the other copies. An empty reason
    list means the row is valid."""
    cur = current_snapshot(roster)
    cols = cur.columns
    groups = cur.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    base = F.array_compact(F.array(
        F.when(F.col("empid").isNull() | (strip_ws("empid") == ""), F.lit("empid_missing")),
        F.when(F.col("workstate_acronym").isNull(), F.lit("work_state_unknown")),
        F.when(F.col("workstreet").isNull() | F.col("workcity").isNull(), F.lit("work_address_missing")),
        F.when(~is_whole_number("homezip"), F.lit("zip_invalid")),
    ))
    copies = F.filter(
        F.array(
            F.struct(base.alias("reasons"), F.lit(1).cast("long").alias("rows")),
            F.struct(F.array_append(base, F.lit("duplicate_row")).alias("reasons"), (F.col("__n") - 1).alias("rows")),
        ),
        lambda x: x["rows"] > 0,
    )
    return groups.select(*cols, F.inline(copies))


def rejects_summary(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0).groupBy("empid", "reasons").agg(F.sum("rows").alias("rows"))


def zip_values(roster: DataFrame) -> DataFrame:
    return roster.select("homezip").distinct().select(
        "homezip", pad_zip("homezip").alias("zip5"), is_whole_number("homezip").alias("valid")
    )


def address_values(roster: DataFrame) -> DataFrame:
    values = roster.select(F.explode(F.array("workstreet", "workcity")).alias("value")).filter(
        F.col("value").isNotNull()
    ).distinct()
    return values.select("value", address_case("value").alias("cased"))


def dues_names(dues: DataFrame) -> DataFrame:
    names = dues.select("fullname").filter(F.col("fullname").isNotNull()).distinct()
    last, first = split_last_space("fullname")
    return names.select("fullname", last.alias("last_part"), first.alias("first_part"))


def local_texts(roster: DataFrame, dues: DataFrame) -> DataFrame:
    roster_side = roster.select(F.lit("roster").alias("source"), F.col("pstext").alias("text"))
    dues_side = dues.select(F.lit("dues").alias("source"), F.col("local").alias("text"))
    texts = union_by_name(roster_side, dues_side).filter(F.col("text").isNotNull()).distinct()
    local = F.when(F.col("source") == "roster", roster_local("text")).otherwise(dues_local("text"))
    return texts.select("source", "text", union_of("text").alias("union"), local.alias("local")).withColumn(
        "district", local_district("local")
    )


# Entry points over a tables folder.

def roster_file_periods(spark: SparkSession, root: str) -> DataFrame:
    return file_periods(Tables(spark, root).barg_rows)


def latest_roster_files(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(Tables(spark, root).barg_rows, "file", 2)


def roster_churn_by_file(spark: SparkSession, root: str) -> DataFrame:
    return churn_by_file(Tables(spark, root).barg_rows)


def new_roster_field_values(spark: SparkSession, root: str) -> DataFrame:
    return new_field_values(Tables(spark, root).barg_rows)


def new_roster_field_lists(spark: SparkSession, root: str) -> DataFrame:
    return new_field_lists(Tables(spark, root).barg_rows)


def roster_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rejects and pass valid rows on; returns the reject summary."""
    checked = validate_rows(Tables(spark, root).barg_rows)
    folder = run_folder(spark, "roster_row_validation")
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    stored = spark.read.parquet(f"{folder}/checked")
    stored.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    stored.filter(F.size("reasons") == 0).drop("reasons", "rows").write.mode("overwrite").parquet(f"{folder}/valid")
    return rejects_summary(spark.read.parquet(f"{folder}/quarantine"))


def home_zip_normalize(spark: SparkSession, root: str) -> DataFrame:
    return zip_values(Tables(spark, root).barg_rows)


def address_case_values(spark: SparkSession, root: str) -> DataFrame:
    return address_values(Tables(spark, root).barg_rows)


def dues_name_split(spark: SparkSession, root: str) -> DataFrame:
    return dues_names(Tables(spark, root).dues_lines)


def union_local_parse(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return local_texts(t.barg_rows, t.dues_lines)


# Roster reports stated as SQL over the same tables (DuckDB dialect).
FILE_PERIODS_SQL = """
SELECT file,
  CASE WHEN regexp_matches(substr(file, 1, 4), '^[0-9]{4}$') AND CAST(substr(file, 3, 2) AS INT) BETWEEN 1 AND 12
       THEN make_date(2000 + CAST(substr(file, 1, 2) AS INT), CAST(substr(file, 3, 2) AS INT), 1) END AS period,
  count(*) AS rows, count(DISTINCT CASE WHEN unionname = 'UCW' THEN empid END) AS union_employees
FROM barg_rows GROUP BY file
"""

LATEST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file DESC) AS INT) AS rank, file, rows
FROM (SELECT file, count(*) AS rows FROM barg_rows GROUP BY file ORDER BY file DESC LIMIT 2)
"""

CHURN_BY_FILE_SQL = """
WITH f AS (SELECT file, lag(file) OVER (ORDER BY file) AS previous_file FROM (SELECT DISTINCT file FROM barg_rows)),
u AS (SELECT DISTINCT file, empid FROM barg_rows WHERE unionname = 'UCW' AND empid IS NOT NULL)
SELECT f.file, f.previous_file,
  (SELECT count(*) FROM (SELECT empid FROM u WHERE file = f.file EXCEPT SELECT empid FROM u WHERE file = f.previous_file)) AS added,
  (SELECT count(*) FROM (SELECT empid FROM u WHERE file = f.previous_file EXCEPT SELECT empid FROM u WHERE file = f.file)) AS removed,
  (SELECT count(*) FROM (SELECT empid FROM u WHERE file = f.file INTERSECT SELECT empid FROM u WHERE file = f.previous_file)) AS kept
FROM f WHERE f.previous_file IS NOT NULL
"""

NEW_FIELD_VALUES_SQL = """
WITH u AS (SELECT file, workstreet || ', ' || workcity || ', ' || workstate_acronym AS label, unionlocal
           FROM barg_rows WHERE unionname = 'UCW'),
c AS (SELECT max(file) AS v FROM barg_rows)
SELECT 'work_location' AS field, label AS value FROM
  (SELECT label FROM u WHERE file = (SELECT v FROM c) EXCEPT SELECT label FROM u WHERE file <> (SELECT v FROM c))
UNION ALL
SELECT 'local', unionlocal FROM
  (SELECT unionlocal FROM u WHERE file = (SELECT v FROM c) EXCEPT SELECT unionlocal FROM u WHERE file <> (SELECT v FROM c))
"""

NEW_FIELD_LISTS_SQL = f"""
WITH v AS ({NEW_FIELD_VALUES_SQL})
SELECT f.field, list_sort(list_filter(list(v.value), lambda x: x IS NOT NULL)) AS "values"
FROM (VALUES ('work_location'), ('local')) f(field) LEFT JOIN v ON v.field = f.field
GROUP BY f.field
"""

ROW_VALIDATION_SQL = """
WITH cur AS (SELECT * FROM barg_rows WHERE file = (SELECT max(file) FROM barg_rows)),
r AS (
  SELECT empid, list_filter([
    CASE WHEN empid IS NULL OR regexp_matches(empid, '^[\\s\\p{Z}]*$') THEN 'empid_missing' END,
    CASE WHEN workstate_acronym IS NULL THEN 'work_state_unknown' END,
    CASE WHEN workstreet IS NULL OR workcity IS NULL THEN 'work_address_missing' END,
    CASE WHEN homezip IS NULL OR NOT regexp_matches(homezip, '^[0-9]+(\\.0)?$') THEN 'zip_invalid' END,
    CASE WHEN row_number() OVER (PARTITION BY cur ORDER BY empid) > 1 THEN 'duplicate_row' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM cur)
SELECT empid, reasons, count(*) AS "rows" FROM r WHERE len(reasons) > 0 GROUP BY empid, reasons
"""

ZIP_VALUES_SQL = """
SELECT homezip,
  CASE WHEN regexp_matches(homezip, '^[0-9]+(\\.0)?$') THEN
    CASE WHEN length(n) < 5 THEN lpad(n, 5, '0') ELSE n END END AS zip5,
  coalesce(regexp_matches(homezip, '^[0-9]+(\\.0)?$'), false) AS valid
FROM (SELECT homezip, regexp_replace(regexp_extract(homezip, '^([0-9]+)', 1), '^0+(.)', '\\1') AS n
      FROM (SELECT DISTINCT homezip FROM barg_rows))
"""

DUES_NAMES_SQL = """
SELECT fullname,
  CASE WHEN strpos(fullname, ' ') > 0 THEN regexp_replace(fullname, ' [^ ]*$', '') ELSE fullname END AS last_part,
  CASE WHEN strpos(fullname, ' ') > 0 THEN regexp_extract(fullname, ' ([^ ]*)$', 1) END AS first_part
FROM (SELECT DISTINCT fullname FROM dues_lines WHERE fullname IS NOT NULL)
"""

LOCAL_TEXTS_SQL = """
WITH t AS (
  SELECT DISTINCT 'roster' AS source, pstext AS text FROM barg_rows WHERE pstext IS NOT NULL
  UNION
  SELECT DISTINCT 'dues', local FROM dues_lines WHERE local IS NOT NULL),
p AS (
  SELECT source, text, split_part(text, ' ', 1) AS "union",
    CASE WHEN source = 'roster' THEN nullif(regexp_extract(split_part(text, ' ', 2), '[0-9]+'), '')
         ELSE ltrim(nullif(regexp_extract(text, '[0-9]+'), ''), '0') END AS local
  FROM t)
SELECT source, text, "union", local,
  CASE WHEN local = '13000' THEN 'D2-13' WHEN local LIKE '1%' THEN 'D1' WHEN local LIKE '2%' THEN 'D2-13'
       WHEN local LIKE '3%' THEN 'D3' WHEN local LIKE '4%' THEN 'D4' WHEN local LIKE '6%' THEN 'D6'
       WHEN local LIKE '7%' THEN 'D7' WHEN local LIKE '9%' THEN 'D9' END AS district
FROM p
"""

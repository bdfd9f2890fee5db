"""Distinct workers over longer spans: a rolling year from stored quarterly counts, and how many stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans.headcount import NULL_LABEL, in_unit, in_unit_facts
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

# Distinct counts are HyperLogLog sketches of 2**14 cells: 0.8 % standard error,
# 16 KB at most, and sketches of several quarters or districts can be united.
SKETCH_BITS = 14
ALL_DISTRICTS = "all"


def quarter_of(date: Column) -> Column:
    return F.trunc(date, "quarter").cast("date")


def _quarterly(facts: DataFrame, fmc_codes: DataFrame, states: DataFrame) -> DataFrame:
    return in_unit_facts(facts, fmc_codes, states).select(
        quarter_of(F.col("date")).alias("quarter"), *[F.coalesce(c, F.lit(NULL_LABEL)).alias(c) for c in ("subsidiary", "district")], "uuid")


def quarter_digests(rows: DataFrame) -> DataFrame:
    """A number for each quarter that changes with its rows, whatever their order."""
    row = F.xxhash64("subsidiary", "district", "uuid").cast("decimal(20,0)")
    return rows.groupBy("quarter").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("digest"))


def refresh_quarters(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Stored sketches per quarter, subsidiary and district; only quarters whose rows changed are counted again.

    Quarters that have no rows any more get an empty part."""
    digests = quarter_digests(rows)
    counted = digests.join(rows, "quarter").groupBy("quarter", "digest", "subsidiary", "district").agg(
        F.hll_sketch_agg("uuid", F.lit(SKETCH_BITS)).alias("workers"), F.count("uuid").alias("rows"))
    stored = table.read(counted.schema).select("quarter", F.col("digest").alias("known")).distinct()
    changes = digests.join(stored, "quarter", "full").filter(~F.col("digest").eqNullSafe(F.col("known"))).select("quarter", "digest").collect()
    changed = [r["quarter"] for r in changes if r["digest"] is not None]
    if changed:
        table.stage_parts(counted.filter(F.col("quarter").isin(changed)), "quarter")
    for row in changes:
        if row["digest"] is None:
            table.stage(counted.limit(0), f"part={row['quarter']}")
    if changes:
        table.publish()
    return table.read(counted.schema)


def rolling_year(cells: DataFrame) -> DataFrame:
    """Workers of each quarter and the three before it, per district and in total, from stored sketches."""
    quarters = cells.select("quarter").distinct()
    later = F.explode(F.transform(F.array(*map(F.lit, range(4))), lambda n: F.add_months("quarter", 3 * n)))
    spread = cells.select(later.alias("quarter"), F.explode(F.array("district", F.lit(ALL_DISTRICTS))).alias("district"), "workers", "rows")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("workers")).cast("double")
    return spread.join(quarters, "quarter", "left_semi").groupBy("quarter", "district").agg(
        F.when(F.sum("rows") > 0, estimate).otherwise(0.0).alias("workers"))


def retention(facts: DataFrame, fmc_codes: DataFrame) -> DataFrame:
    """Of the workers who first appear in a quarter, how many have dues in each later one.

    A worker's quarters are gathered as a set, so their number of rows does not matter."""
    rows = in_unit(facts.filter(F.col("uuid").isNotNull()), fmc_codes).select("uuid", quarter_of(F.col("date")).alias("quarter"))
    seen = rows.groupBy("uuid").agg(F.min("quarter").alias("cohort"), F.collect_set("quarter").alias("quarters"))
    active = seen.select("cohort", F.explode("quarters").alias("quarter")).groupBy("cohort", "quarter").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.filter("quarter = cohort").select("cohort", F.col("active").alias("size"))
    last = active.agg(F.max("quarter")).scalar()
    grid = sizes.select("cohort", "size", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 3 MONTHS"))).alias("quarter"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "quarter"], "left").select("cohort", "quarter", "size", count.alias("active"), (count / F.col("size")).alias("share"))


# Entry points over a tables folder. ``store`` names the folder in which the
# quarterly counts are kept; without it every quarter is counted.

def headcount_rolling_year(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    table = StoredTable(spark, f"{store or run_folder(spark, 'headcount')}/quarterly_workers")
    return rolling_year(refresh_quarters(_quarterly(t.dues_facts, t.fmc_codes, t.state_districts), table))


def dues_worker_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retention(t.dues_facts, t.fmc_codes)


_IN_UNIT = """
SELECT f.*, date_trunc('quarter', date)::DATE AS quarter FROM dues_facts f LEFT JOIN fmc_codes c
  ON f.fmc_code = c.fmc_code AND f.fmc_reason_type = c.fmc_reason_type WHERE coalesce(in_barg_unit, true)"""

RETENTION_SQL = f"""
WITH r AS (SELECT DISTINCT uuid, quarter FROM ({_IN_UNIT}) WHERE uuid IS NOT NULL),
w AS (SELECT uuid, min(quarter) AS cohort FROM r GROUP BY uuid),
s AS (SELECT cohort, count(*) AS size FROM w GROUP BY cohort),
a AS (SELECT cohort, quarter, count(*) AS active FROM r JOIN w USING (uuid) GROUP BY cohort, quarter),
g AS (SELECT cohort, size, unnest(generate_series(cohort, (SELECT max(quarter) FROM r), INTERVAL 3 MONTH))::DATE AS quarter FROM s)
SELECT cohort, quarter, size, coalesce(active, 0), coalesce(active, 0) / size FROM g LEFT JOIN a USING (cohort, quarter)
"""

# The exact counts that the rolling year estimates.
EXACT_YEAR_SQL = f"""
WITH r AS (
  SELECT quarter, coalesce(district, '(null)') AS district, uuid FROM ({_IN_UNIT}) f LEFT JOIN state_districts d ON f.building_state = d.state
  WHERE date >= DATE '2017-07-01'),
y AS (SELECT q.quarter, unnest([district, 'all']) AS district, uuid
  FROM (SELECT DISTINCT quarter FROM r) q JOIN r ON r.quarter BETWEEN q.quarter - INTERVAL 9 MONTH AND q.quarter)
SELECT quarter, district, count(DISTINCT uuid) FROM y GROUP BY quarter, district
"""

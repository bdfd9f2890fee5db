"""rosterflow: Spark jobs for a union's roster sync, dues headcount and survey intake.

The package is organised by layer:

* ``functions``  -- Column expressions (text cleaning, dates, codes, JSON answers).
* ``operators``  -- DataFrame -> DataFrame building blocks (snapshots, set
  differences, joins, rankings, aggregates).
* ``sources``    -- readers and writers (tables, survey pages, workbooks,
  delimited text, ledgers, document stores, outboxes).
* ``plans``      -- the end-to-end jobs, each a function of DataFrames plus a
  ``(spark, tables_dir)`` entry point that reads the named tables.
* ``streaming``  -- incremental forms of the intake jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

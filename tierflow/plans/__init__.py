"""The jobs, one module per subject area.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the input
tables ``<folder>/<table>.parquet``; the building blocks beside it take and
return DataFrames so they compose into larger plans.

* ``weather``: API replies to bronze, silver, metric and imperial gold, profiles and summaries.
* ``traffic``: poll replies to readings, minute-keyed merges, coverage and hourly profiles.
* ``sales``: vehicle sales summaries, bands, rankings, dates and quantiles.
* ``prices``: monthly extracts as versions, change feed, history and audited loads.
* ``campaign``: delimited delivery, dated snapshots, partitioned exports, response rates.
* ``listings``: SQL views and bound SQL over rentals and stolen vehicles; rent parsing.
* ``runlog``: a run log table in a fixed-offset local time.
* ``inventory``: row counts of the input tables.
"""

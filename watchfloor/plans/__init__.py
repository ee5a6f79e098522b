"""Entry points that compute each library result from a directory of landing tables in one call.

Each plan is a function ``(spark, data_dir) -> DataFrame``. Plans support backfills, what-if runs
and data exploration, and need no deployment. A plan named after a job runs that job against a
scratch catalog and returns its output table; the others compose the transformations directly.

Each subpackage also contains equivalent DuckDB queries, which the tests compare the plans against;
see :mod:`watchfloor.plans.sql_equivalents`.
"""

"""Named queries over a directory of exported tables, each a function of ``(spark, data_dir)``.

Each query passes the tables to a job or report. Those that write output use an isolated lake in
scratch space, and the result is read back from there. Where available, a matching ``*_SQL``
constant holds the equivalent DuckDB query, and the tests compare the two results.
"""

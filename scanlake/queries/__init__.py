"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of Parquet tables (see :class:`scanlake.sources.dataset.Dataset`) and is
never modified: jobs write any tables or files to a new scratch directory. To persist that output,
pass ``path`` where supported, or call the job in :mod:`scanlake.plans` or
:mod:`scanlake.streaming` with your own warehouse and directories.

Where a result can be expressed in SQL, the ``*_SQL`` constant below the function is a DuckDB
reference query, written for clarity rather than scale. The tests compare the two.
"""

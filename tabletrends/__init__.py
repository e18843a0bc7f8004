"""Spark-native jobs for text lines, person records, commune CSVs and yearly series.

Every operator is a function from DataFrames (or Columns) to DataFrames (or
Columns) built on Spark SQL, so Catalyst plans, prunes and pushes down the
whole job.  The caller owns the SparkSession; nothing here changes its
configuration.

Layout:

* ``sources``    -- reading and writing tables, text, CSV and SQL views
* ``functions``  -- column expressions (tokens, number parsing, formatting)
* ``operators``  -- DataFrame operators (reshape, aggregates, set operations,
                    regression, sketches, upserts)
* ``plans``      -- the jobs: one function ``(spark, data_dir)`` per query
* ``streaming``  -- Structured Streaming versions of the text and record jobs
"""

__version__ = "0.1.0"

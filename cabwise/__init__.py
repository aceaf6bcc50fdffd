"""cabwise: trip-record analytics on Spark.

Every job is a function from DataFrames (or table paths) to DataFrames, built
from the DataFrame API and ``pyspark.ml`` so that Catalyst plans it and the
same code runs on a laptop or a large cluster.

Subpackages:

* ``sources``    -- table loading, the declared trip schema, CSV in/out and the
                    raw export-line parser.
* ``functions``  -- column expressions (marker sizes, colour ramps, company
                    keys, great-circle distance, safe ratios).
* ``operators``  -- reusable DataFrame operators (cleaning, sampling, spatial
                    counting, statistics, clustering, regression,
                    classification, proximity joins).
* ``plans``      -- the analyses themselves, one function per report, each
                    taking ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming jobs over arriving export files and
                    revisions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

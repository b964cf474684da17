"""quarry: cleaning, profiling and ranking of tabular data on Apache Spark.

The package is organised by what a piece of code does:

* ``quarry.functions`` -- Column -> Column expressions (parsing, recoding, splitting).
* ``quarry.operators`` -- DataFrame -> DataFrame operators (cleaning, metrics,
  ranking, profiling, encoding, correlation, regression, sketches).
* ``quarry.sources`` -- reading and writing tables, typed staging tables, views,
  delimited-text ingest.
* ``quarry.plans`` -- the end-to-end analyses (epidemic panel, property sales,
  film catalogue, music track list and charts) and the jobs that run them.
* ``quarry.streaming`` -- Structured Streaming versions of the incremental jobs.

Every operator builds a lazy DataFrame plan; nothing collects data rows to the
Spark driver except bounded statistics (a handful of quantile boundaries).
"""

__version__ = "0.1.0"

"""tessera: Spark-native jobs for market trades, text corpora and binary integer files.

Every public function takes DataFrames (or a session and paths) and returns a lazy
DataFrame; planning, partitioning and execution are left to Spark.  Modules:

* ``tessera.functions``  -- column expressions: intervals, epoch times, text patterns.
* ``tessera.sources``    -- readers and writers: trade files, archives, corpus, uint32 files.
* ``tessera.operators``  -- candles, per-side VWAP, word statistics, integer statistics.
* ``tessera.plans``      -- whole jobs that validate inputs and write their outputs.
* ``tessera.streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

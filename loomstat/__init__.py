"""loomstat: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``loomstat.sources``   typed table readers, line parsers and result writers
* ``loomstat.functions`` column expressions (tokenisers, name cleaning, validity, formatting)
* ``loomstat.operators`` reusable DataFrame operators (grouped counts, top-k, ties,
  latest-per-key, size-checked broadcast joins, sketches, UDF wrappers)
* ``loomstat.plans``     the analytic jobs, one module per family
* ``loomstat.streaming`` Structured Streaming versions of the incremental jobs

Every job is a function from DataFrames to a DataFrame; the ``*_job`` wrappers read the
tables from a data folder and optionally write the result the way the job prescribes.
"""

__version__ = "0.1.0"

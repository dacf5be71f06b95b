"""Clinical-trial tabulation and safety analytics on Spark DataFrames.

The package turns raw case-report tables into standard tabulation records,
derives subject-level analysis tables and computes adverse-event summaries.
Every operator is a plain ``DataFrame -> DataFrame`` transformation built from
Spark's own column expressions, so Catalyst plans, prunes and pushes down the
work and the same code runs on one study or on many pooled across a cluster.

Layout:

* ``sources``    table schemas, loading with schema checks, CSV text output
* ``functions``  column helpers: text normalisation, ISO 8601 dates, statistics
* ``operators``  reusable table operators: record numbering, first/last merges,
                 event stacking, codelist lookups
* ``plans``      the clinical derivations: disposition (DS), subject level
                 (ADSL), safety summaries, data quality, incremental upkeep
* ``streaming``  Structured Streaming versions of the disposition build and the
                 severity distribution
* ``jobs``       one function per named job, ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"

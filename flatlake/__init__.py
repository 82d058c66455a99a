"""flatlake: incremental loading and analysis of housing resale transactions and
daily overnight interest rates, built on Spark DataFrames.

The package is organised by what each part does:

* ``sources``   read the raw inputs: the object listing of the raw zone, landed
                records, captured API pages, CSV snapshot lines.
* ``functions`` column expressions (period parsing, text parsing, validity rules,
                exact and approximate statistics).
* ``operators`` DataFrame -> DataFrame steps: curation, lake rebuild rules,
                incremental-load planning, audits, rate series and analytics.
* ``sinks``     idempotent writers for the raw zone, curated folders, the
                month-partitioned table and the commit log.
* ``plans``     end-to-end jobs taking ``(spark, source_dir)``.
* ``streaming`` Structured Streaming versions of the loads and monitors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""cohortkit: Spark DataFrame operators that turn raw clinical registry feeds
into a validated, analysis-ready cohort.

The package is organised by role:

* ``sources``   - declared schemas of the raw feeds, configuration tables and
  versioned, atomically published output tables.
* ``functions`` - column-level helpers (rounding, strict date parsing, exact
  quantiles) shared by the operators.
* ``operators`` - composable ``DataFrame -> DataFrame`` steps: standardize,
  keep latest, audited joins, derived measures, outlier fences, contract
  validation, imputation, summaries, upserts.
* ``plans``     - named jobs over a folder of feeds; each takes
  ``(spark, folder)`` and returns a lazy ``DataFrame``.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

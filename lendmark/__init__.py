"""Spark-native batch and streaming jobs for pledged-collateral lending and
council property reports.

The library is organised by role:

* ``lendmark.sources``   declared schemas, table loading, file readers and writers
* ``lendmark.functions`` column expressions (valuation arithmetic, text checks,
  seeded draws)
* ``lendmark.operators`` reusable DataFrame operators (skew-aware joins, as-of
  join, top-k, row de-duplication, stacking, audits)
* ``lendmark.lending``, ``lendmark.councils``, ``lendmark.quality``,
  ``lendmark.analytics``, ``lendmark.sketches``, ``lendmark.synthetic``
  the domain logic, DataFrame in and DataFrame out
* ``lendmark.plans``     ready-to-run jobs that read a folder of tables
* ``lendmark.streaming`` Structured Streaming versions of the lending jobs
"""

__version__ = "0.1.0"

"""Integrity-risk analytics on Spark.

The package loads the raw records of an examination cycle into a star schema,
scores every exam center with rule-based indices, statistical screens and
learned models, and publishes a prioritised audit list. Every computation is
a DataFrame job, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - declared raw schemas, readers, sinks and run-scoped tables.
* ``functions`` - column expressions (rounding, date keys, labels, p-values).
* ``operators`` - generic DataFrame operators (ranks, quantiles, statistics,
  neighbours, forests, boosting, clustering, forecasting, data quality).
* ``plans``     - the exam-domain jobs composed from the operators.
* ``streaming`` - continuous complaint intake.
* ``jobs``      - one ``(spark, raw_dir)`` entry point per published query.
"""

__version__ = "0.1.0"

"""billspark: billing analytics for a medical diagnostic centre, on Spark.

The library turns the centre's invoice, line, payment, customer, doctor,
price-list and lifecycle-log tables into reports, claim runs, pricing,
numbering, validation and import/export jobs. Every job is a DataFrame
plan: the work is partitioned and shuffled by Spark, and Python only
declares the plan.

Layout:

* ``sources``   -- declared schemas, table readers, versioned writes,
  JSON documents, legacy extracts, snapshots.
* ``functions`` -- column expressions (text masks, search patterns,
  dates, money rounding, amounts in words).
* ``operators`` -- DataFrame-to-DataFrame transformations.
* ``plans``     -- jobs of ``(spark, data_dir)`` that read the tables and
  compose operators.
* ``streaming`` -- Structured Streaming forms of the event-driven jobs.
"""

__version__ = "0.1.0"

"""Row-level expressions.

Most helpers take and return Spark SQL strings for use with ``selectExpr``, ``where`` and
``named_columns``. A string is sent to the JVM in one call regardless of expression size, which
keeps planning cheap for micro-batches, whose plans are rebuilt on every trigger.
"""

"""tessera: Spark-first analytics jobs and reusable DataFrame operators.

Every public function takes and returns Spark DataFrames or Columns, so the
work stays inside Catalyst and runs unchanged on one laptop core or on a large
cluster.  Sub-packages:

- ``sources``    readers and writers for files, catalog tables, JDBC and Kafka
- ``functions``  Column expressions (text, numbers, dates, JSON, CSV, arrays)
- ``operators``  relational, aggregate, ordering, sampling and layout helpers
- ``ml``         feature preparation, model training and evaluation
- ``plans``      the end-to-end jobs: retail, ratings, marketing, text,
                 tracks and labelled points
- ``streaming``  Structured Streaming sources, idempotent sinks and jobs
"""

__all__ = ["session"]

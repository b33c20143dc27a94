"""Event analytics on Spark.

Clickstream rankings, traffic and visitor counts, sensor aggregates and
alerts, login and order sequence patterns, message batching and bulk
operations on versioned cell tables, written as DataFrame functions that
Catalyst plans and Structured Streaming runs continuously.

Layout:

* ``sources``   -- table readers with declared schemas, text and topic I/O.
* ``functions`` -- column expressions (slot hash, record text, JSON, times).
* ``operators`` -- reusable DataFrame -> DataFrame operators.
* ``plans``     -- the batch jobs, one function per job.
* ``streaming`` -- the continuous forms of the jobs.
"""

__version__ = "0.1.0"

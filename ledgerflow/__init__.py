"""ledgerflow: payment and event-stream analytics on Spark.

Batch jobs are plain functions from DataFrame to DataFrame built on Spark SQL
expressions; stream jobs run the same rules on Structured Streaming with
keyed state. See the README for the list of jobs.
"""

__version__ = "0.1.0"

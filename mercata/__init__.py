"""mercata: commerce and operations analytics on Spark.

Batch and streaming jobs for a sales warehouse, nested customer records,
multi-warehouse stock consolidation, a job-ad leaderboard, an audit change
feed, website-visit streams and spooled web-server logs.

Layout:

- ``functions``: column expressions (dates, text, JSON messages).
- ``operators``: DataFrame -> DataFrame transforms, one module per domain.
- ``sources``: readers and writers (files, catalog tables, JDBC, topics).
- ``streaming``: Structured Streaming jobs.
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the raw tables.
"""

__version__ = "0.1.0"

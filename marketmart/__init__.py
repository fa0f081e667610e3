"""marketmart: a Spark-native stock-market and news-sentiment warehouse.

Raw feeds of listed companies, market snapshots, daily price bars and news
articles with sentiment are staged, loaded into a star schema (a calendar,
type-2 company history, an insert-only news dimension and price, sentiment
and topic facts) and analysed, all as DataFrame transformations that Spark
plans and distributes.

Packages:

* ``functions``  column expressions shared by every job
* ``sources``    raw API responses, landed feed batches, JSON archives, JDBC
* ``operators``  staging, surrogate keys, dimensions, facts, data quality
* ``analytics``  price, news and company analyses over the warehouse
* ``plans``      jobs that read the raw tables from a folder and run a query
* ``streaming``  incremental loads with Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

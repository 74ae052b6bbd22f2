"""clickworks: search click analytics on Spark.

Turns raw click logs and JSON feedback into search sessions, compacts the session
archive, fits a position-based click model (attractiveness of a result for a query
times examination of its position) by expectation-maximisation, publishes and
re-ranks with it, keeps running click counts per rank, and generates labelled
synthetic sessions. Everything is a DataFrame transformation or a Structured
Streaming query, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

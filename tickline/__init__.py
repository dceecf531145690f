"""Market-quote ingestion and analytics on Spark.

Quotes are polled for a watchlist, published as JSON messages to a topic,
decoded and validated by a Structured Streaming consumer and stored in a
Parquet tick store partitioned into time chunks.  Batch and streaming
reports read the topic, the store and the provider responses.
"""

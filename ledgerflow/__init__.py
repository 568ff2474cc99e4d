"""ledgerflow: point-of-sale transaction analytics on Spark DataFrames and Structured Streaming.

Distributors send transactions as keyed Avro messages; a consumer sums the amounts per
distributor in short arrival batches and keeps a dense, restartable report of each
distributor's running total and the share of it that the latest batch contributed.
The same operators serve historical tables and live streams.
"""

__version__ = "0.1.0"

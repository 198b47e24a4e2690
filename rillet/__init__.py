"""rillet: stream-analytics operators for Spark DataFrames.

Running aggregates, count batches, event- and processing-time windows,
sessions, joins, exclusion lists and text parsing, written once for batch
DataFrames and, where the job is a stream, for Structured Streaming.
"""

__version__ = "0.1.0"

"""Structured Streaming jobs over the exchange message feed.

Input shape: any streaming DataFrame with ``seq`` (long), ``received_at``
(timestamp) and ``value`` (message text).  A file source over a message log
folder is the default; a Kafka source's offset, timestamp and value map onto
the same three columns.
"""

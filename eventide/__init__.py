"""eventide: event-stream analytics on Spark DataFrames.

Plain functions from DataFrame to DataFrame that parse raw text into typed
events; filter, route and merge them; enrich them from a changing dimension;
keep running aggregates and history per key; aggregate and rank in tumbling
and sliding windows; classify late events and fire early results; and read
and write files, Kafka-shaped record tables and JDBC tables.  Every function
builds a Catalyst plan; Python runs only where a caller supplies its own
function.
"""

__version__ = "0.1.0"

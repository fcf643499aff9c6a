"""stockledger: inventory analytics on Spark.

Conforms raw inventory header and transaction feeds into typed, audited
tables; generates Gregorian and 4-4-5 fiscal calendars; summarizes inventory
value by fiscal period; cleans numeric text from the item master; checks data
quality; and runs incremental, streaming, merge, snapshot and compaction jobs.
Everything is expressed with the DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"

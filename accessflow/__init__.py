"""accessflow: answer data-subject access requests with Spark.

Requests arrive as raw message-log records. The intake validates them strictly,
keeps rejects in a table and keeps the latest request per person. The export
gathers every record of each person with an open request through a chain of
left joins (including a join on car ownership periods), writes the records and a
cover letter per recipient and then marks the answered requests completed.

Everything is expressed with DataFrames, Spark SQL expressions and Structured
Streaming, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

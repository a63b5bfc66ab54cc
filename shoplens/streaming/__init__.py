"""Structured Streaming versions of the shop analytics.

The activity log and sales table are read as streams of their files.  Running
aggregates keep their full state in Spark's checkpointed state store and write
every micro-batch's changed rows to a changelog table; the current value of a key
is its row from the latest batch.  Event-time windows use watermarks, and rows
that arrive after their window closed go to a quarantine table.
"""

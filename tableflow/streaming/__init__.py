"""Restartable Structured Streaming jobs over landed files.

Every job keeps its progress in a checkpoint folder: restarting with the same
checkpoint resumes after the last committed micro-batch.  Sinks are either
Spark's file sink (exactly-once through its own log) or a keyed table, in which
a replayed micro-batch only adds copies that don't count.
"""

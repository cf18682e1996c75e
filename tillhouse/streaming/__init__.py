"""Structured Streaming jobs: totals kept current as rows arrive.

Each job reads a source table as a stream of files, cleans it with the same
expressions as the batch jobs, and writes its result table through
``foreachBatch``. Progress lives in a checkpoint folder, so a stopped job
restarts where it left off; each micro-batch's write is keyed by its batch
id and replaces what an interrupted attempt of the same batch wrote, so no
row is counted twice.
"""

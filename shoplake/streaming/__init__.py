"""Structured Streaming jobs over landing files as they arrive.

Every job reads a folder of landing files with the file source, one file
per micro-batch, and keeps its progress in a checkpoint folder, so a
restart resumes with the first unprocessed file.  Jobs whose state is a
table (history, upserts, hourly windows, audits) apply each micro-batch
with ``foreachBatch`` and commit it per epoch, so a replayed epoch is
applied once.
"""

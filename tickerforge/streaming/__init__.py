"""Structured Streaming jobs that keep stored tables current from arriving files.

Each job reads landed files with a declared schema, applies every micro-batch
as one keyed upsert in ``foreachBatch``, and records progress in a checkpoint
folder. The winning reply's ordering key is stored with each row, so a late
file with an older reply, a replayed file or a re-run micro-batch after a
failure leaves the table unchanged.
"""

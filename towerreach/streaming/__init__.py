"""Structured Streaming jobs.

All three use a file source with a checkpoint, so each landed file is
processed exactly once across stops and restarts, and ``foreachBatch`` to
write each micro-batch's result to its own folder. A batch's folder is named
by its epoch and derived only from the newest complete folder of an earlier
epoch, so a replayed batch rebuilds the same contents. Incomplete folders
(from a failed attempt) have no ``_SUCCESS`` marker and are never read.
"""

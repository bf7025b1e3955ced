"""Structured Streaming jobs over tick files, metric lines and metrics tables.

Every query requires a checkpoint folder, so a restart resumes where it
stopped. Sinks are either file sinks (exactly once) or ``foreachBatch``
writers that overwrite the output of their batch id, so a retried batch
replaces its own output instead of adding to it.
"""

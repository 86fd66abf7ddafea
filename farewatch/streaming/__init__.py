"""Structured Streaming jobs.

Each job keeps its progress in a checkpoint and writes every micro-batch to
its own ``batch_id=N`` folder with overwrite, so a retried batch replaces
its earlier attempt instead of adding a second copy.  Stored tables are
read through the helpers here, which reduce the batch folders to one row
per key.
"""

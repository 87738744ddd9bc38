"""Structured Streaming jobs that incrementally update stored tables from feeds.

Feeds contain duplicate and out-of-order rows, sometimes days late, and every amount must still be accounted for. The
jobs therefore set no watermark and never drop late data: they persist their state, look up only the ids in each batch,
and update the affected days.

Each ``maintain_*`` function takes streaming DataFrames from any source, such as files or Kafka, and returns a
``LiveTable`` with the started query. The checkpoint is stored next to the tables, so restarting a job with the same
output resumes it.
"""

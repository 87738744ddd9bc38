"""Batch jobs that read a source, apply operators and write stored tables. All jobs are safe to rerun."""

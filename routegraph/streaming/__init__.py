"""Structured Streaming jobs that keep network tables current.

Stop rows and change-feed rows arrive as Parquet files in a folder.  Each
job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without losing or double-counting rows, and writes its
current table to an output folder after every micro-batch.
"""

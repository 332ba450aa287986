"""Structured Streaming implementations of the jobs.

Each job expects its input in arrival order and stores its checkpoint and tables in one directory.
The stored result is independent of micro-batch boundaries and restarts. No job uses a watermark,
because late data must always be processed.
"""

"""Structured Streaming jobs that consume the request logs.

Each micro-batch is one commit to the target, so results are visible while a stream runs, and a restart neither loses
nor duplicates rows. Results are written immediately and corrected when a late-arriving request changes them.
"""

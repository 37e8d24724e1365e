"""Structured Streaming jobs over the review message topic and fetched pages.

Every job is checkpointed.  Outputs are stores that only grow: each micro-batch
adds its rows once, whatever restarts, retries or new checkpoints happen.
"""

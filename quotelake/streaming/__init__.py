"""Structured Streaming jobs.

Each job returns a stream writer with its checkpoint location set. Add a trigger and start it, or
pass it to ``runner.run_available_now`` from a scheduler. No job uses a watermark: restatements and
duplicates can arrive arbitrarily late, and dropping them would change the result.
"""

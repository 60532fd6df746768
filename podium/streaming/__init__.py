"""Structured Streaming jobs over arriving files.

Sinks write each micro-batch to a new attempt folder below its own
``batch_id=N`` folder, and readers take the latest committed attempt, so a
micro-batch replayed after a failure or restart supersedes its own output
instead of adding to it, and nothing is deleted; the stream's checkpoint
records which input files each micro-batch consumed.
"""

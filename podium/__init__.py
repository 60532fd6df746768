"""Conference analytics on Spark.

Batch and streaming jobs for a conference application: rating refreshes,
top-k digests, registration imports, reminders and announcements written
to an idempotent outbox, and live session activity in event-time windows.
Every job is a DataFrame plan over tables; nothing is computed on the
Spark driver beyond small scalars.
"""

__version__ = "0.1.0"

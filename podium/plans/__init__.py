"""Runnable jobs: each function takes a session and the folder holding the
tables, reads what it needs, runs the operators and returns the result.

Jobs that write (refreshed tables, imports, the outbox) put their output in
a fresh folder below the session's checkpoint root and return what they
wrote, read back from storage. SQL constants next to some jobs
state the same result in plain SQL over the tables, for tests.
"""

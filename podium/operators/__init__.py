"""DataFrame-to-DataFrame operators of the conference jobs.

Each operator takes tables as DataFrames and returns a lazy DataFrame; the
plans in ``podium.plans`` read the tables, chain operators and write results.
"""

"""Column expressions: text templates, strict parsing and schedule times.

All helpers return ``pyspark.sql.Column`` built from Spark's built-in
functions, so they run inside whole-stage code generation; none is a UDF.
"""

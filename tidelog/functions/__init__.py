"""Column expressions: casts, envelope parsing, time and key helpers.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls into Python per row.
"""

"""Column expressions: built-in Spark functions composed into reusable pieces.

Everything here returns a ``Column`` and stays inside whole-stage codegen; no
Python runs per row.
"""

"""Ready-to-run jobs over a folder of tables.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns the result as a DataFrame. Where the result can
be stated in SQL, a ``*_SQL`` constant beside the function gives it for DuckDB
over views named like the tables; the tests compare the two.
"""

"""datamill: data-mining jobs on Spark DataFrames.

Survey statistics, partition-skew profiling, rating prediction (item mean,
item neighbourhood, ALS), exact frequent-itemset mining (level-wise Apriori,
SON, FP-Growth), TF-IDF features with Lloyd and MLlib k-means, and windowed
counts over a feed of post records, batch or streaming.

Every operator is a function from DataFrames to a DataFrame with column names
as parameters. Operators never change session settings and work with ANSI mode
on; the caller owns the SparkSession.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions of this package that run inside Spark tasks (Arrow UDFs, grouped
    # and stateful pandas functions) travel with the task instead of being
    # imported by name, so executors need no installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

"""brasa: Spark-native sales and inventory analytics for restaurant chains.

Operators are plain functions from DataFrames to DataFrames; column names and
thresholds are arguments. ``brasa.plans`` binds the operators to the stored
tables of a data folder, one function per report or model job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

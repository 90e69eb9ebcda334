"""Plans: each function binds operators to the stored tables of a data folder.

Every plan takes ``(spark, root)`` where ``root`` holds one Parquet table per
sheet, and returns a lazy DataFrame. Where a result can be stated in SQL, the
module carries that SQL as a constant named for what it computes; the tests run
it in DuckDB over the same tables and compare.
"""

"""Reports. Each takes a SparkSession and the exports directory, and returns one DataFrame.

Reports that depend on an analysis table also accept a ``target`` and read the table from there if it is published.
"""

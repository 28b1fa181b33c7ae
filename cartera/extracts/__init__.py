"""Simple single-step queries over the input tables.

Each extract takes a SparkSession and the input directory, and demonstrates one operation used by
the reports: filtering, joining, aggregating, sorting, formatting or publishing.
"""

"""tillhouse: a Spark-native retail warehouse and analytics library.

It takes the raw extract of a retail chain's operational database (eight
tables of text, as they land from CSV or a database), cleans it, gates it on
key, reference and total checks, keeps a raw Parquet layer, builds a star
schema, and answers the business questions on top: monthly revenue with
growth, and returns by category.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"

"""Sales analytics on Spark.

Customers, sales reps, a product catalogue, order headers and lines, and revenue
targets, stored as Parquet tables.  The package reports on them (revenue and
profit by period, category and region; rep scorecards, commissions, customer
lifetime value, product margins, target attainment), keeps them sound (bulk
validation, inserts, keyed updates, cascading deletes) and ingests raw intake
feeds in batch or as streams.  Every job is a DataFrame plan built from Spark's
own functions, with exact decimal arithmetic for money.
"""

__version__ = "0.1.0"

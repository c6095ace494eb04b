"""tillroll: retail purchase analytics on Spark.

A library of DataFrame-to-DataFrame functions over till (purchase line) data:
load and audit purchases, label them with calendar, season, category and
promotion, report on popularity, seasonality and co-purchases, mine frequent
itemsets and association rules, recommend items from their descriptions,
suggest store layouts, and label a live purchase feed with promotions.

Everything runs as Spark SQL, MLlib or Structured Streaming plans, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

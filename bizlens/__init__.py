"""Business-table analytics on Spark.

Cleaning and profiling, segment reports, customer lifecycle and value analysis,
A/B test analysis, rule-based text features, order pricing and return rules,
product placement scoring, and feature engineering, model fitting and
evaluation, each written as DataFrame jobs that partition, shuffle and
aggregate on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

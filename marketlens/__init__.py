"""marketlens: marketplace analytics on Apache Spark.

Loads the order, line, payment, review, customer, product, seller and category
tables of an online marketplace and computes the dashboard marts (revenue
trend, category and seller rankings, customer spend tiers, review scores by
delivery outcome, data-health checks, headline figures) and a class-balanced
late-delivery risk model, as DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"

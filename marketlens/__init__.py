"""marketlens: marketplace analytics on Apache Spark.

Reads the order, item, payment, review, customer, seller, product, geolocation and
category tables of an online marketplace and computes revenue and demand metrics,
rankings, delivery and satisfaction summaries, grouped demand forecasts with holdout
scores, text briefs and recommendation records.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions. Most take optional grouping keys ``by`` so one job answers for the whole
marketplace or for every state, seller or category at once.
"""

__version__ = "0.1.0"

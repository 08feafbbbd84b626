"""vitrine: Spark-native analytics for retail sale offers.

Offers are product cards seen on a shop's sale listing during one collection
run. The package turns stored listing pages into raw offers, enriches them
(prices, discounts, price tiers, product classes, comparison with the batch
mean), keeps a partitioned history with CSV and catalog outputs, and answers
dashboard questions over that history. Every step is a DataFrame-to-DataFrame
function built from Spark's built-in expressions, so the work is planned by
Catalyst and spread over the cluster.

Layout:

- ``functions``: ``Column -> Column`` rules (text cleaning, price parsing,
  discounts, labels, formatting, HTML field extraction).
- ``operators``: ``DataFrame -> DataFrame`` steps (enrichment, filters,
  KPIs, rankings, box statistics, capture handling, history maintenance).
- ``sources``: readers and writers (tables, landing CSV, history store,
  snapshot, CSV log, catalog table, JDBC).
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: incremental jobs with Structured Streaming.
"""

__version__ = "0.1.0"

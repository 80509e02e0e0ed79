"""lakemart: a Spark-native sales data lake.

The library lands relational sales tables as CSV text, curates them into typed,
lineage-stamped Parquet, and publishes business marts that answer SQL. Every
step is a DataFrame plan that Spark partitions, shuffles and optimises; no rows
pass through the Spark driver.

Subpackages:

* ``functions``  column expressions: text coercion, money, month buckets, day counts.
* ``sources``    readers and writers: landing CSV, curated Parquet, JDBC, the catalog.
* ``operators``  reusable table operators: schema enforcement, joins, grouped sums,
  hierarchy walks, itemsets, sketches, merges, data-quality reports.
* ``plans``      the business marts, analytics reports, models and the three pipeline stages.
* ``streaming``  Structured Streaming versions of the payment and order marts.
"""

__version__ = "0.1.0"

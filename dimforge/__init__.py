"""dimforge: warehouse data-modelling jobs on Apache Spark.

Cumulative dimensions, slowly changing dimensions, activity date lists and
bitmasks, array-packed monthly facts, property-graph tables, enrichment joins,
data-quality audits and repeatable partitioned, bucketed and sorted writes.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions; the ``plans`` package wires them to concrete tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""Sales-rep data warehouse on Spark.

The package turns raw sales-rep rosters and sales transactions (XML documents, or
rows already split from them) into a validated normalised layer, aggregates that
into a star schema, and answers the reporting questions asked of it. Every step is
a DataFrame transformation, so the same code runs in local mode and on a cluster.

Layout:

- ``functions``: column expressions for parsing and formatting text values.
- ``sources``: file discovery, XML scans, staging of split rows, table storage
  and JDBC export.
- ``operators``: dense key assignment, lookups, data-quality checks and table
  inspection.
- ``plans``: the normalised and star builders, the loads, the analytical queries
  and the report datasets.
- ``streaming``: continuous ingestion and continuously maintained rep facts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

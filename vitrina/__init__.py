"""vitrina: product-catalog and review analytics on Spark.

The package turns stored sitemaps and captured JSON API responses of an online shop into a URL work
queue, an append-only bronze log, typed silver tables, a gold price-feature table and profiles of it.
Every job is a plain DataFrame function built from Spark's own expressions.

Subpackages:

- ``functions``: Column helpers (JSON access, URL ids, text cleaning, buckets, stamps).
- ``sources``: table readers, declared schemas, sitemap parsing, file and table sinks.
- ``operators``: reusable DataFrame operators (filters, dedup, unnesting, statistics, graphs).
- ``plans``: the jobs themselves, one function per job, each taking a session and a data folder.
- ``streaming``: Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"

"""The jobs: one module per area, each job a ``<name>_job(spark, data_dir)`` returning a DataFrame.

``discovery`` (sitemaps, URL queue), ``ingest`` (request plan, capture decoding, bronze batches),
``silver`` (flat and enriched layers), ``gold`` (price features), ``profile`` (gold profiles),
``catalog``, ``reviews`` and ``monitoring`` (analytics and health checks), ``upsert`` (current
products), ``models`` (price and review-star models). Next to its jobs each module keeps DuckDB SQL
that states what they return, used by the tests.
"""

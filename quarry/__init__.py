"""quarry: batch analytics and data-mining jobs written as Spark DataFrame plans.

The package is organised by role:

* ``sources``   readers, writers and the small versioned-table helper used for upserts;
* ``functions`` column expressions (tokenising, id parsing, dates, vector distances);
* ``operators`` DataFrame -> DataFrame building blocks (counts, top-k, itemsets, graphs,
  k-means steps, weather aggregates, sketches);
* ``plans``     the end-to-end jobs, each a function of ``(spark, data_dir)``;
* ``streaming`` Structured Streaming versions of the counting and upsert jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

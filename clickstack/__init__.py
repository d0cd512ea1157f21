"""clickstack: clickstream and shop-event analytics as Spark DataFrame jobs.

Layers, from the bottom up:

* ``functions``  column expressions (URL decoding and hosts, slugs, age bands,
  event JSON fields, UTC calendar parts) that stay inside Spark's code generation;
* ``sources``    readers and writers for the files, stores and message logs the
  jobs consume and produce;
* ``operators``  DataFrame -> DataFrame transforms: histograms, relevance
  scoring, the customer mart, event archiving, the user-by-item matrix, user
  features, data-quality checks;
* ``streaming``  the continuous hourly sales report;
* ``plans``      end-to-end jobs and ready-made reports over a folder of tables.
"""

__version__ = "0.1.0"

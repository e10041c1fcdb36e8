"""stagecraft: load staged CSV, JSON and XML files into typed tables with Spark.

Files land on *stages* (a retail CSV stage, a people JSON stage and a book
catalog XML stage).  The library turns them into typed Parquet tables and
builds views, reconciliations and analytics on top, entirely as Spark
DataFrame plans:

* ``sources``   -- stage versions, CSV record assembly, JSON and XML parsing
* ``functions`` -- column helpers over variant documents and XML element trees
* ``operators`` -- flattening, latest-wins merges, version diffs, graph
                   components and sketches
* ``warehouse`` -- typed tables, views, constraints and the load ledger
* ``plans``     -- the end-to-end jobs, each a function of (spark, data_dir)
* ``streaming`` -- incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"

"""Word-frequency analytics on text streams and tables with Apache Spark.

Subpackages:

* ``functions``: column expressions (decoding, splitting, batch-end time, pair text)
* ``sources``: readers of stored tables and of folder, message-table and Kafka streams
* ``operators``: DataFrame-to-DataFrame building blocks (counts, windows, top-k, audits, ...)
* ``plans``: one ``(spark, data_dir) -> DataFrame`` function per named query
* ``streaming``: the live jobs, their exactly-once sinks and a command line
"""

"""DataFrame-to-DataFrame operators; each works on a table and, where Spark allows, on a stream."""

"""linkrank: link ranking of wiki dumps on Apache Spark.

Reads one-page-per-line wiki dumps, extracts titles and links into a typed
link graph, scores every page with rounds of link rank, and writes the pages
in order of importance.  Every step is a DataFrame-to-DataFrame function:

* ``linkrank.functions``: column expressions (title and link parsing, Java
  double notation).
* ``linkrank.operators``: records, edges, degrees, rank rounds, ordering,
  edit feed handling and sketches.
* ``linkrank.sources``: dump text, input tables, tagged graph state and
  ranking text.
* ``linkrank.streaming``: Structured Streaming jobs over lines and edits.
* ``linkrank.plans``: complete jobs taking ``(spark, tables_dir)``.
"""

"""viewpulse: audience analytics for live-streaming platforms on Apache Spark.

A crawler observes every live broadcast at fixed instants (crawls); each observation of one
stream in one crawl is a snapshot row. This package turns crawl files and snapshot messages into
an archive, keeps live rankings of streams and games per crawl, and reports over the archive.

Layout:
  sources/    readers for crawl files, id lists, the snapshot topic, feeds and stored rankings
  sinks/      writers for messages, the members table, feeds and ranking documents
  functions/  column expressions (parsing, ratios, JSON) and the distributed ranking helper
  operators/  DataFrame -> DataFrame analyses (snapshots, rankings, histories, reports)
  streaming/  Structured Streaming jobs (archive, feeds, live rankings)
  plans/      end-to-end jobs taking (spark, tables_dir), as a scheduler would launch them
"""

__version__ = "0.1.0"

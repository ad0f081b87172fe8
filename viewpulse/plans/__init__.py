"""End-to-end jobs. Each takes (spark, tables_dir), where tables_dir holds the stored tables as
``<name>.parquet`` (archive, messages, crawl_lines, id_lists), and returns its result as a
DataFrame. Jobs that write (feeds, documents, archives) write under a fresh folder in the
cluster's shared checkpoint folder and return what they stored, read back."""

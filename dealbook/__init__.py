"""dealbook: CRM sales analytics on Spark.

Turns landed CRM records (leads, contacts, companies, users, pipelines and the
custom-field catalogue) and the wide per-branch lead exports into enriched
tables, a daily per-manager snapshot history and per-manager scorecards.

Layout:
    functions/  column-expression builders (dates, numbers, text, JSON values)
    sources/    table readers and writers (declared schemas, CSV, history)
    operators/  DataFrame -> DataFrame building blocks
    plans/      multi-step jobs that write tables (extract, load, snapshot, report)
    streaming/  Structured Streaming and incremental-merge jobs
    jobs        one callable per named query: (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"

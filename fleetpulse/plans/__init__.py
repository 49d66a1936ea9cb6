"""Jobs: operators wired to tables under a root folder.

``jobs`` holds read-only queries of the form ``job(spark, root)``;
``pipeline`` holds the jobs that write (enrichment, import, detection and
logging, exports) and the incremental pass that chains them.
"""

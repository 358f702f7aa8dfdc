"""ledgerflow: ETL, data-quality and business reporting as Spark DataFrame jobs.

The package is layered:

* ``functions``  column expressions (date parsing, text cleaning, rounding)
* ``sources``    readers and writers (landed tables, export files, CSV/JSON
                 records, workbooks, REST pages)
* ``operators``  DataFrame -> DataFrame transforms (cleaning, enrichment,
                 warehouse upserts, quality profiles, payload flattening,
                 reports)
* ``plans``      end-to-end jobs that take ``(spark, source_dir)`` and
                 return a DataFrame
* ``streaming``  incremental ingest of export files with checkpoints
"""

__version__ = "0.1.0"

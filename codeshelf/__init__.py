"""codeshelf: load published medical code releases into Spark tables that keep every release.

The package turns the raw inputs of a code-release site -- fetched web pages, downloaded zip
archives, staged text files and spreadsheet workbooks -- into six code tables (diagnosis codes,
POA exemptions, procedure codes, service codes, unit limits and procedure-pair edits), each
row stamped with the source file it came from and that file's release date.

Layout:

* ``functions`` -- Column expressions: text cleaning, file-name rules, release dates.
* ``sources``   -- readers that turn binary or text inputs into rows on the executors
  (staged text lines, zip archives, xlsx workbooks, HTML pages).
* ``operators`` -- DataFrame-to-DataFrame building blocks (parsers, sinks, ledgers, joins).
* ``plans``     -- the loaders and the reports built on the loaded tables.
* ``streaming`` -- Structured Streaming versions of staging and loading.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

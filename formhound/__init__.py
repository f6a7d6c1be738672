"""formhound: find forms, and the web pages that link to them, in large crawled collections.

The package is a set of plain ``DataFrame -> DataFrame`` functions and Spark ML
pipelines. The caller owns the ``SparkSession``; nothing here collects a
data-sized result to the driver.

Sub-packages:

* ``functions``  column expressions (URL parsing, tokens, hashing, file decoding)
* ``operators``  relational building blocks (cleaning, links, crawl, features, scoring, evaluation)
* ``sources``    table loaders and writers (Parquet, delimited shards, CSV reports)
* ``plans``      whole jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  incremental versions of link discovery, extraction and scoring
"""

__version__ = "0.1.0"

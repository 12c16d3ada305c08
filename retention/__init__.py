"""retention: churn analytics and binary classification on Spark.

The package loads customer exports and live account feeds, cleans and
profiles them, encodes features, samples and splits repeatably, trains and
evaluates classifiers with ``pyspark.ml``, and returns every result as a
Spark DataFrame. Data-sized work always runs as Spark jobs; only model
parameters and small, bounded statistics reach the driver.

Layout:

* ``sources``    readers of the exports and feeds, lake-table writers
* ``functions``  column expressions: encodings, validity rules, key hashing
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming jobs over the live snapshot feed
"""

__version__ = "0.1.0"

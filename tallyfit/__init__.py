"""tallyfit: batch and streaming text, table and regression jobs built on Spark.

The package is organised by layer:

* ``functions`` - column expressions (word extraction, number parsing, hashing).
* ``sources``   - readers and writers for the four raw tables and for files.
* ``operators`` - reusable DataFrame operators (counting, ranking, histograms,
  profiles, snapshots, sketches, regression).
* ``plans``     - end-to-end jobs, one function per job, each taking a
  ``SparkSession`` and the folder that holds the tables.
* ``streaming`` - Structured Streaming versions of the jobs that must keep a
  result current while rows arrive.
"""

__version__ = "0.1.0"

"""Analytics for streams and tables of social-media posts on Apache Spark.

The package is organised by layer:

* ``functions``  column expressions (hashtag tokens, hour labels, keyword words,
  JSON codecs, map folding) that run inside Spark's generated code;
* ``sources``    readers and writers: post tables, message topics and keyed
  result stores kept as versioned Parquet;
* ``operators``  DataFrame-to-DataFrame transforms shared by batch and
  streaming jobs (filters, counts, rankings, sliding windows, reports);
* ``streaming``  Structured Streaming jobs with checkpoints and keyed sinks;
* ``plans``      named end-to-end queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"

"""tidelog: batch and streaming Spark jobs over keyed record logs.

The package works on a landed copy of a partitioned record log (topic,
partition, offset, timestamp, key, value, headers), on consumer-group offset
commits and on raw text files. Every job is a function from DataFrames to a
DataFrame, so Catalyst sees the whole plan; the few jobs that need per-key
state across micro-batches use Structured Streaming.

Layout:

* ``sources``   - reading and checking the tables, decoding files, writing sinks
* ``functions`` - Column expressions (key hash, UTF-16 length, time buckets, ...)
* ``operators`` - DataFrame-to-DataFrame building blocks (as-of join, windows, ...)
* ``plans``     - the jobs: read the tables under a folder and return a result
* ``streaming`` - micro-batch versions of the jobs that run continuously
"""

__version__ = "0.1.0"

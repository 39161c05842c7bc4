"""tidepool: text and log stream processing on Spark.

The library counts words over tumbling and sliding time windows, cleans
labelled tab-separated reports, archives them in time-bucketed folders and
relays records between topics, sockets, files and the console.  Every
transform is a ``Column -> Column`` or ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so the same code runs on a batch table
and under Structured Streaming.

Packages:

* ``functions`` -- column expressions (UTF-8 decoding, tokenizing, report
  cleaning, time bucketing, rendering).
* ``sources`` -- readers for topic records, sockets, the text archive and
  offset commits.
* ``operators`` -- reusable DataFrame operators (record de-duplication,
  windowed counts, ordered look-back, sessions, top-k, sketches, profiles).
* ``plans`` -- the batch jobs, one function per job, each taking
  ``(spark, tables_dir)``.
* ``streaming`` -- the long-running stream jobs and their sinks.
"""

__version__ = "0.1.0"

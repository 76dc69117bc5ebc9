"""gridflow: Spark jobs for electricity-meter and grid telemetry.

The package decodes broker records, aggregates voltage over event-time
windows, keeps a Parquet reading lake and its catalog table, enriches
readings with expected-load profiles, and trains and applies a voltage
regression in batch and on streams.

Layout:

* ``functions``  column expressions (decoding, encoding, time, splits)
* ``sources``    topic, lake and catalog readers
* ``sinks``      topic, lake and table writers
* ``operators``  DataFrame-to-DataFrame transforms, the same for batch and stream
* ``streaming``  long-running Structured Streaming jobs
* ``ml``         feature preparation, training, model storage and scoring
* ``plans``      the named reports and jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"

"""rowsmith: table profiling, classifier training, pattern mining and stream
flagging, written as Spark DataFrame jobs.

Layout:

* ``sources``   readers that turn raw line tables into typed, validated rows,
                with malformed lines set aside as quarantine.
* ``functions`` reusable column expressions (missing tests, number grammar,
                text renderings).
* ``operators`` DataFrame-to-DataFrame building blocks: profiling, ordering,
                reshaping, pattern mining, models, metrics and tuning.
* ``plans``     named queries and whole jobs over a folder of tables; each
                takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` Structured Streaming intake and flagging of visit messages.
"""

__version__ = "0.1.0"

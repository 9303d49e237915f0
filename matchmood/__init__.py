"""matchmood: sentiment and team-support analytics for short posts about live matches.

The library is a set of PySpark DataFrame jobs.  Every operator is either a
``Column -> Column`` expression or a ``DataFrame -> DataFrame`` function, so the
same logic serves batch replays and Structured Streaming micro-batches.

Layout:

* ``functions``  -- column expressions (text cleaning, tokens, flags, labels)
* ``sources``    -- readers for the landed tables, feeds, text and archive files
* ``operators``  -- DataFrame operators (dedupe, keyword filter, Naive Bayes,
  sentence scoring, team support, enrichment, windows, rankings, sessions)
* ``sinks``      -- index documents, archive files, partitioned tables
* ``streaming``  -- checkpointed streaming jobs
* ``plans``      -- named jobs taking ``(spark, tables_dir)``; the entry points
"""

__version__ = "0.1.0"

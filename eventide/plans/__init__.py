"""Ready jobs over the event tables, one function ``(spark, data_dir)``
each: ``event_jobs`` (typed event log), ``record_jobs`` (raw topic
records), ``text_jobs`` (text feed), ``tally_jobs`` (user records and
profiles), ``sink_jobs`` (jobs that write) and ``udf_jobs`` (caller
functions)."""

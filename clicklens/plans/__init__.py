"""Jobs: functions of ``(spark, data_dir)`` that read the input tables, run the
operators and return (and where asked, store) their result."""

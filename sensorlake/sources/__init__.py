"""Sources and sinks: dataset tables, CSV, the JSON archive, topics, JDBC and the Parquet store."""

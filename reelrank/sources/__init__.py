"""Sources and sinks: delimited text, Avro, JDBC, catalog tables and versioned tables."""

"""Sources and sinks: fixed-schema table readers, delimited files, JDBC, writers."""

"""Sources and sinks: table, file, catalog and HTTP readers and writers."""

"""Sources and sinks: table readers, inbox scans and stage-table writers."""

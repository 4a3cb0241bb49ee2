"""Sources and sinks: raw tables, landed CSV lines, bronze and gold folders."""

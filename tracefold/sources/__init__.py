"""Sources and sinks: broker records, landed files and key-value stores."""

"""Sources and sinks: archives, landed text files, CSV, JSON and tables."""

"""Sources and sinks: ZIP archives, landed CSV files and the trip table."""

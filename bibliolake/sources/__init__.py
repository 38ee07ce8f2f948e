"""Sources and sinks: the Parquet and JSON Lines stores, raw dump files and card text."""

"""Output sinks: Parquet tables, the cell store, text files and topics."""

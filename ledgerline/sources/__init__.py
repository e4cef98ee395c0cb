"""Table sources and sinks: warehouse reads, JDBC scans, workbook ingestion and period loads."""

"""Table readers, declared schemas, CSV score files and batch ingestion."""

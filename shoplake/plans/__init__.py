"""Jobs: silver tables, gold marts, reports, ingestion and the daily refresh."""

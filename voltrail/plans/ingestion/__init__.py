"""Poll ingestion and snapshot table maintenance."""

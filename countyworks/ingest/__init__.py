"""The ingestion service: download requested files to the landing zone and load them into tables."""

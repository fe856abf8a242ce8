"""Policy and claim analytics on Apache Spark: ingestion, validation, a star schema, reports and access control."""

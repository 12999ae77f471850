"""Output sinks: Parquet tables and upserts, outbound sheets and external databases."""

"""Readers and writers: Parquet sources, delimited files, catalog tables, JDBC and exports."""

from railpulse.sources.tables import read_source, read_sources

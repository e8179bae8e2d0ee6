"""Sources and sinks: filing archives, stage tables and period-partitioned datasets."""

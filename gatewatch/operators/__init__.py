"""DataFrame-to-DataFrame operators: ingest, lookups, profiles, rules, outputs and anomaly screening."""

"""Jobs that wire operators over one data set: ingest, detection, features and anomaly screening."""

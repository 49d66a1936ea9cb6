"""Tables on disk: schemas, scans, CSV import and sinks."""

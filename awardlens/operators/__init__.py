"""DataFrame operators: cleaning, scoring, reporting, validation, search ingest and profiling."""

"""End-to-end plans: dump ingest, the SQL surface, the twelve query variants, and jobs over a
data folder."""

"""Table-level steps of the load: export parsing, staging, calendar, dimensions, facts,
profiles and audits.  Each is a function from DataFrames to DataFrames."""

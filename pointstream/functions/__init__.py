"""Column expressions: payload parsing, time buckets and UTC dates, bands and labels."""

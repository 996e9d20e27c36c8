"""Column expressions for parsing and formatting text records, ordering pairs, and UTC time bucketing."""

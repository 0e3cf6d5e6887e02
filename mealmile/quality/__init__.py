"""Data profiling and audits that surface quality issues before the data is used downstream."""

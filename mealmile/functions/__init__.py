"""Time zone-independent column expressions that use only built-in Spark functions."""

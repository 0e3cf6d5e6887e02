"""Management reports and operational analyses built on the warehouse tables."""

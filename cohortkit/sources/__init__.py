"""Raw feeds, configuration tables and published output tables."""

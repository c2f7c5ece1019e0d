"""Named jobs over a data folder, feature tables and model jobs."""

"""DataFrame-to-DataFrame operators of the import, analysis, search and works jobs."""

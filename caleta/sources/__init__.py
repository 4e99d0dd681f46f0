"""Sources: stored tables, raw lab files (CSV, zipped CSV) and stored web pages."""

"""Writers: the fragments table, its manifest, zipped CSV exports and quarantine tables."""

"""Sources: raw tables with declared schemas, cleaned samples, synthetic stand-in tables."""

"""Rankings, searches, tables and chart datasets built from the stored catalogue."""

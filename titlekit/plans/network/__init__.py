"""Graph analysis of the catalogue's collaboration network of films and people."""

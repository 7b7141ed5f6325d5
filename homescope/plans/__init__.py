"""Report and analysis jobs composed from the operators."""

"""Table and text file readers, and parsers that convert lines into typed rows."""

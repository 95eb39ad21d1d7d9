"""Writers for reports, word counts and tables that support upserts."""

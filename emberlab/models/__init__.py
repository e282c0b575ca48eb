"""Models that are fitted on one table and applied to others."""

"""Published tables and reports, each a pure DataFrame -> DataFrame plan."""

"""Models that forecast the next hour's rate, and their evaluation."""

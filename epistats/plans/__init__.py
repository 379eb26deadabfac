"""Models, reports, checks and analyses over the case-count tables."""

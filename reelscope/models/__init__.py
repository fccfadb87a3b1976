"""View count models and their evaluation."""

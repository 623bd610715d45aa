"""Feature preparation and model training, evaluation, publishing and scoring."""

"""Machine learning jobs that fill gaps in the analytics using models trained on the responses."""

"""Models trained on the ads, each evaluated on a holdout set."""

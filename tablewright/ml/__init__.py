"""Training, tuning and stress-testing classifiers with MLlib."""

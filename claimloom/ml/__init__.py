"""The 30-day readmission model: features, split, training and evaluation."""

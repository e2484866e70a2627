"""Models trained on warehouse data. Each predictive model holds out some rows for evaluation."""

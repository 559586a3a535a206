"""MLlib tree ensembles with early stopping and cross-validation."""

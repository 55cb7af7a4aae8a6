"""Model training: single trees, multiple trees with shared scans, ensembles and model selection."""

"""Training, backtesting and scoring for the repurchase models."""

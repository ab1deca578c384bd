"""Next-day case forecasting: boosted tree models, evaluation and persistence."""

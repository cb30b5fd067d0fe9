"""MLlib models and feature engineering."""

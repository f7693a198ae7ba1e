"""Pipeline stages, estimators, hyperparameter tuning and model explanations built on Spark ML."""

"""Statistical models. Spark aggregates the data, and NumPy fits the models using only those small aggregates."""

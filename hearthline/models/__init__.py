"""Price and affordability models. All passes over the data run in Spark; only coefficients are collected."""

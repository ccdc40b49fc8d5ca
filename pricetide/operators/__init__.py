"""DataFrame -> DataFrame models and analyses."""

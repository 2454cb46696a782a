"""DataFrame -> DataFrame building blocks used by the models and reports."""

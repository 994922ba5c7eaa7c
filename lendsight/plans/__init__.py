"""Feature blocks, training and scoring tables, reports and the model."""

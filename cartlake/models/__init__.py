"""Models trained on the silver layer. Predictive models are evaluated on held-out data."""

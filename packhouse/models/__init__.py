"""Statistical models. Predictive models are evaluated on each hub's latest round, which is held out from training."""

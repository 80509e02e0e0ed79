"""Business marts, analytics reports, models and the pipeline stages."""

"""Electrical load models: training, persistence with their cleaning parameters, and inference."""

"""Fleet warranty analytics: estimate failure risk and savings from raw vehicle, sensor and claim files."""

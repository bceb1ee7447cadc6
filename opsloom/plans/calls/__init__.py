"""Call-centre analytics: from raw calls to anomaly scores, dashboards and written explanations."""

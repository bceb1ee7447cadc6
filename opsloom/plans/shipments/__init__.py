"""Shipment analytics: daily quantities, forecasts and backtesting."""

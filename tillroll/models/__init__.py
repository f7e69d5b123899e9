"""Segmentation, forecasting and recommendation models trained on sales data.

Forward-looking models train only on sales before a cutoff date. Where later sales exist, they are
returned as actuals alongside the predictions, so every run doubles as a backtest.
"""

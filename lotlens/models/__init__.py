"""Models for shift drivers, for predicting shift, risk and wait times, and for plating regimes."""

"""Forecasts and customer scores. Each model is trained only on orders before its cutoff date."""

from datetime import date

DEFAULT_CUTOFF = date(2014, 1, 1)

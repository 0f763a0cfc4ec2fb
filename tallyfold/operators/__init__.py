"""Data modelling patterns as DataFrame transformations over arbitrary keys, periods and measures."""

"""Credit card reporting: debtor exposure, installments and large transaction analysis."""

"""Money laundering detectors and their combined risk score. None of them use labels."""

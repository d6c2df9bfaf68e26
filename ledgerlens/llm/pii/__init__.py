"""PII detection and redaction using gradient-boosted trees over candidate spans.

`candidates` generates overlapping spans and extracts their format and context features. `model`
trains the trees and calibrates their thresholds, on annotated texts or on synthetic ones from
`examples`. `redaction` selects the spans and masks them. The corpus is processed entirely with the
DataFrame API.
"""

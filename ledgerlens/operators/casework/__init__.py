"""Detector evaluation against labels, and reports for investigators."""

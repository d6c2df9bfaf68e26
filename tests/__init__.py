"""Test suite for ledgerlens."""

"""Test suite for ledgerlight."""

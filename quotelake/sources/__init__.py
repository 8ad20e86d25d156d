"""Readers that parse quote provider data into typed bars."""

"""Test suite for spokework."""

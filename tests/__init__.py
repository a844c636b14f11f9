"""Tests for the shopstrata library."""

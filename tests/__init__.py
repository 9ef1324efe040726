"""Test suite for starfold."""

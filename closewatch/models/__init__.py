"""Trained models as alternatives to the fixed buy and sell rules."""

"""Marts, reports and refresh plans composed from the operators."""

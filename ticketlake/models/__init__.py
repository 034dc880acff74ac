"""Classifiers and other models over request texts and tickets, and their evaluation."""

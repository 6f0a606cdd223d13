"""Classifiers that predict a trait from dosages, and their input preprocessing."""

"""Clinic migration pipelines composed from the generic operators."""

"""Clinic analytics: billing, collections, staff costs and patient usage."""

"""Learners, cross-validation and ensembles. See ``models.base`` for their common interface."""

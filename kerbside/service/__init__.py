"""Infer the operated bus service from predictions: calls, hops, journeys and wait times."""

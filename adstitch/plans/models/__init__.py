"""Modelling jobs on historical data: effect estimation, prediction, segmentation and fraud scoring."""

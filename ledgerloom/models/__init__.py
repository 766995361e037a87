"""Segmentation, classification and model evaluation. Only model-sized results are collected to the driver."""

"""Complaint analysis and segmentation jobs for marketing campaign customers."""

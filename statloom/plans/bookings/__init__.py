"""Cancellation analysis jobs for the hotel bookings dataset."""

"""Batch jobs that build, update, repair and maintain a lake."""

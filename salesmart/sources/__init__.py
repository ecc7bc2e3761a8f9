"""Inputs and outputs: file selection, XML scans, staging, storage and export."""

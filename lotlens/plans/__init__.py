"""Batch jobs that build the analysis tables from raw logs, gauge files and lot histories."""

"""Readers and writers of raw tables and the lake."""

"""Readers and writers: session archives, click logs, models, parameter stores, topics."""

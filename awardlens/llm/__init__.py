"""Preparing text for language-model training: clean, de-duplicate, redact, format, count and pack.

Each module holds one operation as ``DataFrame -> DataFrame`` functions;
``queries`` runs each over the tables of a folder.
"""

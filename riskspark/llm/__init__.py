"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own general interface; ``queries`` applies them
to whole tables of documents and web pages. Nothing else in the library imports this
subpackage.
"""

"""Operators that turn a document corpus into language-model training data.

Every operator takes DataFrames and returns a DataFrame.  ``tessera.llm.queries`` applies each
one, with production parameters, to the ``documents``, ``labels`` and ``embeddings`` tables.
"""

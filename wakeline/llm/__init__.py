"""Prepare text and embeddings for model training: filter, deduplicate, mix, tokenize and shard.

Nothing else in the library depends on this package.
"""

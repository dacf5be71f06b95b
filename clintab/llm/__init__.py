"""Preparation of training text for language models: near-duplicate, quality and toxicity filters, tokenising."""

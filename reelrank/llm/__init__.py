"""Operators that prepare text for training language models: tokens, filters, deduplication,
personal data, packing and nearest neighbours, each over a whole DataFrame of documents."""

"""Preparation of language-model training text: deduplication, extraction,
scans for licences and personal data, quality scoring, mixing, packing and
exact vector search, each as a Spark job over the corpus tables."""

"""Preparation of language-model training data: cleaning, de-duplication,
mixing, formatting, packing and search, each as a Spark job over whole tables."""

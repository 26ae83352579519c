"""Preparation of text corpora for training language models.

Each module holds one operator: quality rules, secret scans, benchmark
decontamination, page text extraction, near-duplicate detection, sharding,
personal data, line de-duplication, token files, sequence packing, source
mixing, tokenizer alignment and hard negatives.
``jobs`` applies them to a folder of tables.
"""

"""Operators for preparing text corpora: near-duplicates, packing, chat formatting, language
identification, search, mixing, token files, licence scans, sketches and URL filters."""

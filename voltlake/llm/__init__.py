"""Preparation of text corpora for language-model training: de-duplication,
language identification, secret, personal-data and licence scans, URL filters,
tokenisation, sequence packing and nearest-neighbour search."""

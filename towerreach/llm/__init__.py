"""Preparation of text corpora for training language models.

Each module holds one operator: benchmark decontamination, URL filters,
personal-data and secret scans, near-duplicate removal, quality rules, licence
recognition, compressed token files, sequence packing, chat formatting,
vector compression and an audit of quality filters.
``queries`` applies them to the tables of a data folder.
"""

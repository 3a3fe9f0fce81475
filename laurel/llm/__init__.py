"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its own general interface:
    mixing.py     repeat documents so that sources reach target weights
    quality.py    rule statistics and an isolation forest that rejects anomalies
    licenses.py   find license notices by MinHash bands, confirm by containment
    topk.py       exact inner-product search over postings
    language.py   language identification with bit-sliced Bloom filters
    neardup.py    near-duplicate groups by a multi-index signature join
    warc.py       write WARC archives and read them back by byte ranges
    toxicity.py   severity grades by ordinal regression
    pii.py        replace personal data with consistent surrogates
    packing.py    pack tokenised documents into fixed-length sequences
queries.py applies them to the tables of a data folder.
"""

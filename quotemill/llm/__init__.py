"""Text corpus preparation for language model training.

``language``           language identification by cross-parsing against suffix automata.
``text_dedup``         near-duplicate text clustering using a chosen-path similarity join.
``embedding_dedup``    near-duplicate vector clustering using dual traversal of cover trees.
``permutation_index``  approximate nearest neighbour search using an inverted index of pivots.
``sanitising``         masking of PII and the terms that disclose it.
``mixing``             source resampling to target weights by Sainte-Laguë apportionment.
``packing``            document packing into training sequences by exact complements.
``sharding``           row assignment to regions, racks and shards by weighted hashing.
``token_shards``       token id storage in searchable wavelet matrices.
``content_archive``    WARC record storage with payload deduplication.
``queries``            entry points that run each of these on a directory of tables.

The remaining modules are helpers for these. Nothing outside this package depends on it.
"""

"""Text corpus preparation for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` (``html`` for pages, ``vec_id`` and ``embedding`` for
vectors). Operators that add columns overwrite existing columns of the same name and preserve the rest.

``main_text``         main content extraction from web pages with a block-level bidirectional LSTM.
``quality_rules``     threshold-based quality rules compiled into a single projection.
``quality_model``     logistic regression on hashed word n-grams.
``language``          language identification with bit-sliced Bloom filters.
``near_duplicates``   SuperMinHash, LSH banding, candidate verification and union-find.
``simhash``           64-bit fingerprints matched with multi-index hashing.
``spot_signatures``   fingerprints built from the words that follow common words.
``personal_data``     PII span detection with weak supervision.
``mixing``            upsampling or downsampling of sources to target weights with pivotal rounding.
``bpe``               byte-level BPE as a finite-state transducer, and streaming decoding.
``token_shards``      token IDs stored as wavelet matrices.
``hard_negatives``    training triplets mined by exact search with segment summary pruning.
``vector_codes``      product quantization, trained with Lloyd's algorithm over cover trees.
``queries``           entry points that run each operator on a directory of tables.

Nothing else in the library depends on this package.
"""

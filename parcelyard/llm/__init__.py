"""Operators that turn a raw text corpus into training data for language models.

========================  ==============================================================================
``quality``               Quality filters, run as a cascade ordered by rejection rate per unit cost
``url_filter``            Block and allow lists, extended by association rules mined from labelled URLs
``language``              Language identification using naive Bayes over character n-grams
``toxicity``              Toxicity classification using a factorization machine over hashed terms
``simhash``               Near-duplicate text detection using a grid join on fingerprints
``embedding_dedup``       Near-duplicate vector detection using tiled int8 products with error bounds
``secrets``               Key and password detection using patterns and two character Markov models
``personal_data``         PII detection (addresses, cards, phones, names): patterns and a skip-chain CRF
``bpe``                   Byte-level BPE encoding and decoding
``packing``               Packing into fixed-capacity token sequences using minimum bin slack
========================  ==============================================================================

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.

Unless its docstring says otherwise, an operator handles edge cases as follows:

- Null text is treated as empty, each invalid UTF-8 byte counts as one unknown character, and text is never truncated.
- Every input row produces its own output, including duplicates and rows with null ids. Empty input gives empty output.
- Other columns pass through, except that an output column overwrites an input column of the same name.
"""

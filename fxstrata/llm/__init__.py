"""Operators that turn a text corpus into training data.

| Module | Purpose |
| --- | --- |
| `quality` | Scores documents with two co-trained classifiers |
| `jaccard` | Clusters near-duplicate documents by Jaccard similarity of word shingles |
| `embedding_dedup` | Clusters near-duplicate embeddings by cosine similarity |
| `decontamination` | Detects overlap with a benchmark |
| `licenses` | Detects license names and notices |
| `secrets`, `pii` | Detect and redact credentials and personal data |
| `url_reputation` | Allows or blocks URLs based on rules and host reputation |
| `byte_bpe`, `token_counts` | Encode, decode and count tokens |

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

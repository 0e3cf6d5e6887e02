"""Corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `warc` | Write web archives, compress each record as its own gzip member and index the offsets |
| `quality` | Score documents with a gated-attention model over their passages |
| `minhash` | Cluster near-duplicates using banded MinHash, odd sketches and exact verification |
| `repeats` | Remove later occurrences of long byte strings using longest previous factors |
| `embeddings` | Cluster near-duplicate vectors using a pivot-permutation index |
| `contamination` | Detect benchmark items and their paraphrases using latent semantic retrieval |
| `secrets` | Detect and redact credentials using a trigram index |
| `preferences` | Convert chosen and rejected chats into a prompt and two masked completions |
| `pieces` | Encode and decode SentencePiece ids, with seeded merge dropout |
| `token_files` | Store token ids as directly addressable codes |

`queries` applies these operators to a directory of tables, `python -m mealmile.llm` runs a single
query, and `corpus_pipeline.py` chains five of them.

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text, chat and vector tables for training language models, on Spark.

One module per operation, each with a general DataFrame -> DataFrame function and a
query over a folder of tables:

    chat              conversations to one training string with a loss mask
    quality_rules     boilerplate lines by document frequency, and document rules
    mixing            source mixture by a low-discrepancy schedule
    topk              exact nearest vectors by tiled matrix products
    packing           documents cut and packed into fixed-length token sequences
    neardup           near-duplicate groups by a MinHash LSH forest
    pseudonyms        format-preserving pseudonyms for personal data
    langid            language by n-gram Bloom filters with language bitmasks
    maxent            hashed maximum-entropy language model and unigram baseline
    quality_model     gradient-boosted trees over document statistics
    prefix_trie       the tree of conversation beginnings, in flat arrays by slot
    url_filter        URLs against an allow and block list, by Bloom filter and exact join
    resampling        documents drawn to resemble a target, by hashed word features

Helpers: `words` (vectorised word hashing), `running` (running totals without hot
tasks), `components` (connected components) and `storage` (intermediate tables).
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that use them, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames:

* ``token_counts``  token totals kept current from signed changes
* ``ngram_join``    near-duplicate documents by word n-gram overlap
* ``credentials``   credentials in texts, with linked multipart credentials
* ``warc``          deterministic WARC archives
* ``language_id``   language of a text, family first
* ``pieces``        SentencePiece BPE encoding and decoding
* ``mixing``        source mixing to target weights
* ``url_filter``    URL allow and block verdicts
* ``exact_dedup``   exact duplicates with streaming state
* ``vector_dedup``  near-duplicate embeddings
* ``vector_search`` exact top-k search by inner product
* ``centroids``     clusters around centroids
* ``filter_audit``  what quality filters remove, in every order

``queries`` applies them to a folder of tables. ``scaling``, ``components`` and
``vectors`` hold what several of them share.
"""

import sys

from pyspark import cloudpickle

# Python workers then need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

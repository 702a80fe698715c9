"""Operators that turn raw text into training data for language models.

``html_text``        main-content extraction from web pages
``language``         language identification
``quality_rules``    cheap heuristic quality filters
``quality_model``    supervised quality classifier
``secrets``          detection of keys and passwords in text
``jaccard_join``     near-duplicate detection
``substring_dedup``  deduplication of passages that appear in an earlier document
``spelling``         spelling normalisation
``decontamination``  detection of benchmark passages in text
``mixing``           document sampling to match target source weights
``chat``             rendering of conversations as text with a loss mask
``token_files``      compressed file storage for token ids
``product_codes``    product quantisation of embeddings to a few bytes each
``queries``          entry points that apply each operator to the tables in a data directory

Nothing else in the library depends on this package.
"""

from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

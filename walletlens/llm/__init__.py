"""Operators that prepare text for training a language model.

======================  ===========================================================================
``html_extraction``     main content extraction from web pages, using boosted trees over DOM nodes
``language``            language identification with error-correcting output codes
``quality``             a calibrated quality score from a Gaussian kernel over document statistics
``quality_rules``       filter rules with thresholds that bound the false rejection rate
``toxicity``            a toxicity score that is invariant to swapping identity terms
``simhash``             clustering of near-duplicate documents
``repeated_passages``   deduplication of paragraphs and passages against earlier documents
``decontamination``     benchmark contamination detection with a positional inverted index
``chat``                message reconstruction from chat event logs, rendered with a loss mask
``byte_bpe``            byte-level BPE encoding, decoding and incremental re-encoding
======================  ===========================================================================

All operators treat null text as empty, read invalid UTF-8 as U+FFFD, and process texts in full.
They select only the input columns they need, so other column names cannot cause conflicts.
"""

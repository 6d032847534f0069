"""Operators for building language-model training data from a document corpus.

Every module holds one operator with a general interface and the whole jobs that
apply it to a folder of tables:

* ``warc`` -- web archives written and read back through verified record chains.
* ``byte_bpe`` -- byte-level BPE encoding and decoding by tree reduction.
* ``decontaminate`` -- benchmark passages found inside documents by edit distance.
* ``ngram_join`` -- documents linked by the Jaccard similarity of word shingles.
* ``toxicity`` -- class-conditional Kneser-Ney models.
* ``repeats`` -- long repeated passages found in suffix order.
* ``pii`` -- personal data replaced by consistent surrogates.
* ``embedding_links`` -- near-duplicate vectors found by neighbour descent.
* ``quality`` -- quality scores from random Fourier features.
* ``chat_format`` -- conversations expanded into one training example per reply.
* ``hard_negatives`` -- rows of another label that score close to an anchor's positives.
* ``main_text`` -- the article of a web page without menus, adverts and comments.
* ``turn_repair`` -- broken conversations mended with the fewest edits.
"""

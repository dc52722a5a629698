"""Preparation of text for training language models, as Spark jobs.

One module per operator; each takes DataFrames and returns a DataFrame:

* ``chat``      -- conversations to training windows with a loss mask
* ``quality``   -- a learned quality score
* ``rules``     -- quality rules from character and common-word histograms
* ``pii``       -- personal data, found by form and by context
* ``urls``      -- allow and block rules that follow redirects
* ``toxicity``  -- a classifier learned from positive and unlabelled text
* ``neardup``   -- groups of near-duplicate documents
* ``packing``   -- token sequences packed into fixed-size training rows
* ``decontam``  -- passages of evaluation sets inside training text
* ``repeats``   -- long passages that repeat across documents
* ``search``    -- ranked word search over a stored index
* ``simhash``   -- groups of texts with nearly equal fingerprints
* ``alignment`` -- tokens of two vocabularies, linked and counted

``words``, ``components`` and ``store`` are shared helpers.
"""

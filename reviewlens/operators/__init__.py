"""Reusable DataFrame operators.

* ``stats``      -- per-product lengths, price observations, moments, Pearson r
* ``tfidf``      -- word occurrences, term counts, tf, document frequency, TF-IDF
* ``ordering``   -- top-k, per-group top-k, distributed global rank
* ``features``   -- hashed TF-IDF with Spark ML, vectors as arrays
* ``classifier`` -- the review rating classifier
* ``quality``    -- copies, orphans, conflicting versions
* ``rowmap``     -- user per-row Python functions, Arrow-batched
"""
